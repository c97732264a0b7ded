"""Beat morphology: ECG wave delineation, and a waveform per beat for comparison with other beats.

Spark flags candidate samples. The same tasks then detect the R peaks, extract a segment around each and measure the
segments with vectorized numpy operations, so no further shuffle is needed.

These are single-lead estimates for trends, not diagnostic measurements.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, cbrt, col, count, median

from wardbeat.functions.times import SECOND_MS, utc_day
from wardbeat.operators.arrow_groups import register_pickle_by_value, rebatch_by_group
from wardbeat.operators.sequences import IS_OWN, SLICE
from wardbeat.operators.waveforms import BEAT_RADIUS_MS, MAX_RR_MS, mark_candidates

register_pickle_by_value(__name__)

TRACE_KEYS = ("patient_id", "monitor_id", "lead")

# Traces are resampled at these offsets from the R peak, covering the maximum RR interval on either side. The output
# shape uses a shorter, coarser grid.
_STEP_MS = 4
_GRID_MS = np.arange(-MAX_RR_MS, MAX_RR_MS + 1, _STEP_MS)
SHAPE_OFFSETS_MS = tuple(range(-120, 321, 8))

# Moving averages over 20 and then 16 ms suppress 50 and 60 Hz powerline interference.
_SMOOTHING = np.convolve(np.convolve(np.ones(5), np.ones(4)), np.ones(2)) / 40

# The trace counts as flat where its slope stays below this fraction of the maximum for this many points.
_QUIET_SLOPE_SHARE = 0.06
_QUIET_POINTS = 4

# Smoothing widens a wave by the distance over which the kernel's cumulative tail weight reaches the flatness threshold.
_BLUR_MS = _STEP_MS * int(
    (_SMOOTHING[: len(_SMOOTHING) // 2].cumsum() >= _QUIET_SLOPE_SHARE).sum()
)

_BASELINE_LEAD_MS = 8
_MAX_SAMPLE_GAP_MS = 40
_MIN_WAVE_MV = 0.04

# Time reserved for the P wave before an R peak, and the minimum extent of the T wave search after it.
_P_WAVE_MARGIN_MS = 220
_T_WAVE_MARGIN_MS = 280

_INTERVALS = ("rr_ms", "pr_ms", "qrs_ms", "qt_ms")


def _find_beat_indices(
    candidates: np.ndarray, times: np.ndarray, signal: np.ndarray
) -> np.ndarray:
    """Return the candidate indices that are local maxima, taking the first on ties, as in `heartbeats`."""
    starts = times.searchsorted(times[candidates] - BEAT_RADIUS_MS)
    ends = times.searchsorted(times[candidates] + BEAT_RADIUS_MS, side="right")
    bounds = np.stack([starts, candidates, ends], axis=1).ravel()
    left_max, right_max, _ = (
        np.maximum.reduceat(np.append(signal, -np.inf), bounds).reshape(-1, 3).T
    )
    return candidates[
        ((starts == candidates) | (signal[candidates] > left_max))
        & (signal[candidates] == right_max)
    ]


def _resample(
    times: np.ndarray, signal: np.ndarray, beat_times: np.ndarray
) -> np.ndarray:
    """Interpolate the signal onto the grid, one row per beat, with NaN where the recording has a gap."""
    targets = beat_times[:, None] + _GRID_MS
    padded = np.concatenate([[-np.inf], times, [np.inf]])
    gaps = (
        padded[np.searchsorted(padded, targets)]
        - padded[np.searchsorted(padded, targets, side="right") - 1]
    )
    return np.where(
        gaps <= _MAX_SAMPLE_GAP_MS, np.interp(targets, times, signal), np.nan
    )


def _value_at(traces: np.ndarray, offset_ms: np.ndarray) -> np.ndarray:
    columns = (
        np.nan_to_num((offset_ms - _GRID_MS[0]) // _STEP_MS)
        .astype(int)
        .clip(0, len(_GRID_MS) - 1)
    )
    return np.where(
        np.isnan(offset_ms), np.nan, traces[np.arange(len(traces)), columns]
    )


def _time_of_max(
    traces: np.ndarray, from_ms: np.ndarray | int, to_ms: np.ndarray | int
) -> np.ndarray:
    """Return the time offset of each row's maximum within the bounds, or NaN if it has no values in that range."""
    valid = (
        (_GRID_MS >= np.reshape(from_ms, (-1, 1)))
        & (_GRID_MS <= np.reshape(to_ms, (-1, 1)))
        & ~np.isnan(traces)
    )
    return np.where(
        valid.any(axis=1),
        _GRID_MS[np.where(valid, traces, -np.inf).argmax(axis=1)],
        np.nan,
    )


def _qrs_bounds(slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the QRS onset and end from the nearest flat segment on each side of the R peak."""
    abs_slopes = np.abs(slopes)
    max_slope = _value_at(abs_slopes, _time_of_max(abs_slopes, -80, 80))
    is_flat = abs_slopes < _QUIET_SLOPE_SHARE * max_slope[:, None]
    runs = sliding_window_view(
        np.pad(is_flat, [(0, 0), (_QUIET_POINTS - 1,) * 2]), _QUIET_POINTS, axis=1
    ).all(axis=2)
    flat_before = runs[:, : len(_GRID_MS)]
    flat_after = runs[:, _QUIET_POINTS - 1 :]
    onset = _time_of_max(np.where(flat_before, _GRID_MS, np.nan), -160, -20)
    end = _time_of_max(np.where(flat_after, -_GRID_MS, np.nan), 20, 200)
    return onset, end


def _find_wave_boundary(
    amplitudes: np.ndarray, from_ms: np.ndarray, to_ms: np.ndarray, reach_ms: int
) -> np.ndarray:
    """Find where the tangent at a wave's steepest point crosses the baseline, or return NaN if there is no wave.

    Selects the most prominent peak within the bounds, which rejects baseline wander. The steepest point is searched
    for within `reach_ms` after the peak, or before it if `reach_ms` is negative.
    """
    width = abs(reach_ms) // _STEP_MS
    padded = np.pad(amplitudes, [(0, 0), (width, width)], constant_values=np.nan)
    sign = np.sign(amplitudes)
    rise = np.minimum(
        sign * (amplitudes - padded[:, : -2 * width]),
        sign * (amplitudes - padded[:, 2 * width :]),
    )
    prominence = np.where(
        rise >= _MIN_WAVE_MV / 4, np.minimum(np.abs(amplitudes), 4 * rise), np.nan
    )
    peak = _time_of_max(prominence, from_ms, to_ms)
    peak_mv = _value_at(amplitudes, peak)
    slopes = np.gradient(amplitudes, _STEP_MS, axis=1)
    descent = -np.sign(reach_ms * peak_mv)[:, None] * slopes
    steepest = _time_of_max(
        np.where(descent > 0, descent, np.nan),
        peak + min(reach_ms, 0),
        peak + max(reach_ms, 0),
    )
    boundary = steepest - _value_at(amplitudes, steepest) / _value_at(slopes, steepest)
    is_wave = (
        (np.abs(peak_mv) >= _MIN_WAVE_MV)
        & (peak >= from_ms + _STEP_MS)
        & (peak <= to_ms - _STEP_MS)
    )
    is_recorded = ~np.isnan(_value_at(amplitudes, boundary)) & (
        np.abs(boundary - peak) <= 2 * abs(reach_ms)
    )
    return np.where(is_wave & is_recorded, boundary, np.nan)


def _measure_traces(
    traces: np.ndarray, elapsed_ms: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `_INTERVALS` of consecutive beats, and their shapes in mV relative to the pre-QRS baseline.

    `elapsed_ms` is the time since the previous row's beat, or infinity if that beat belongs to another trace.
    """
    edge = len(_SMOOTHING) // 2
    smooth = (
        sliding_window_view(
            np.pad(traces, [(0, 0), (edge, edge)], "edge"), len(_SMOOTHING), axis=1
        )
        @ _SMOOTHING
    )
    onset, end = _qrs_bounds(np.gradient(smooth, axis=1))
    in_shape = np.isin(_GRID_MS, SHAPE_OFFSETS_MS)
    # Without a clear QRS onset there is no pre-QRS baseline, so fall back to the median of the shape.
    baseline = _value_at(smooth, onset - _BASELINE_LEAD_MS)
    amplitudes = (
        smooth
        - np.where(
            np.isnan(baseline), np.median(smooth[:, in_shape], axis=1), baseline
        )[:, None]
    )

    # The T wave search extends to the next beat's P wave, and the P wave search back to the previous beat's T wave.
    t_limit = np.maximum(
        np.append(elapsed_ms[1:], np.inf) - _P_WAVE_MARGIN_MS, _T_WAVE_MARGIN_MS
    )
    t_end = _find_wave_boundary(amplitudes, end + 40, t_limit, reach_ms=100)
    cycle = np.minimum(elapsed_ms, MAX_RR_MS)
    previous_t_end = np.where(elapsed_ms <= MAX_RR_MS, np.roll(t_end, 1), np.nan)
    p_limit = np.minimum(
        np.where(np.isnan(previous_t_end), 0.6 * cycle, previous_t_end) - cycle,
        -0.3 * cycle,
    )
    p_onset = _find_wave_boundary(amplitudes, p_limit, onset - 16, reach_ms=-60)
    onset = onset + _BLUR_MS
    end = end - _BLUR_MS
    rr_ms = np.where(elapsed_ms <= MAX_RR_MS, elapsed_ms, np.nan)
    return [rr_ms, onset - p_onset, end - onset, t_end - onset], amplitudes[:, in_shape]


def _describe_beats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, slices in rebatch_by_group(batches, [SLICE, *TRACE_KEYS]):
        times, signal, is_candidate, is_own = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("event_ms", "signal", "stands_out", IS_OWN)
        )
        group_results = []
        for rows in slices:
            beats = rows.start + _find_beat_indices(
                np.flatnonzero(is_candidate[rows]), times[rows], signal[rows]
            )
            segments = _resample(times[rows], signal[rows], times[beats])
            group_results.append(
                (beats, np.diff(times[beats], prepend=-np.inf), segments)
            )
        beats, elapsed_ms, traces = (
            np.concatenate(arrays) for arrays in zip(*group_results)
        )
        if len(beats):
            intervals, shapes = _measure_traces(traces, elapsed_ms)
            result = batch.select([*TRACE_KEYS, "event_ms"]).take(beats)
            for name, values in zip(_INTERVALS, intervals):
                result = result.append_column(
                    name, pa.array(values.round(), from_pandas=True).cast(pa.int32())
                )
            complete_shapes = [
                None if np.isnan(shape).any() else shape for shape in shapes
            ]
            yield result.append_column(
                "shape", pa.array(complete_shapes, pa.list_(pa.float64()))
            ).filter(is_own[beats])


def measure_beats(readings: DataFrame) -> DataFrame:
    """Return one row per heartbeat for each patient, monitor and lead.

    Each row has the RR, PR, QRS and QT intervals, QT corrected by Fridericia's formula, and the `shape` sampled at
    `SHAPE_OFFSETS_MS`. A value is null if an absent wave or a recording gap prevents its measurement.
    A monitor's samples with a missing patient or lead form separate traces, with null in that column.
    """
    marked = mark_candidates(readings, TRACE_KEYS, MAX_RR_MS, int(_GRID_MS[-1]))
    order = (SLICE, *TRACE_KEYS, "event_ms")
    has_candidate = bool_or("stands_out").over(Window.partitionBy(SLICE, *TRACE_KEYS))
    rows = (
        marked.withColumn("wanted", has_candidate)
        .where("wanted")
        .select(*order, "signal", "stands_out", IS_OWN)
    )
    columns = [
        *(f"{key} string" for key in TRACE_KEYS),
        "event_ms bigint",
        *(f"{name} int" for name in _INTERVALS),
    ]
    beats = rows.sortWithinPartitions(*order).mapInArrow(
        _describe_beats, ", ".join([*columns, "shape array<double>"])
    )
    qtc = (
        F.round(col("qt_ms") / cbrt(col("rr_ms") / SECOND_MS))
        .cast("int")
        .alias("qtc_ms")
    )
    return beats.select(
        *TRACE_KEYS, col("event_ms").alias("beat_ms"), *_INTERVALS, qtc, "shape"
    )


def interval_trends(beats: DataFrame) -> DataFrame:
    """Compute each interval's median and number of measurable beats per patient, lead and day.

    Intervals are whole milliseconds, so their cardinality is low enough for exact medians.
    """
    medians = [median(name).alias(name) for name in (*_INTERVALS, "qtc_ms")]
    measured_counts = [
        count(name).alias(name.replace("_ms", "_beats")) for name in _INTERVALS
    ]
    by_day = beats.groupBy("patient_id", "lead", utc_day("beat_ms").alias("day"))
    return by_day.agg(count("*").alias("beats"), *medians, *measured_counts)
