"""Time series, waveform and heartbeat queries over the data lake."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat.operators import (
    beat_shapes,
    signal_levels,
    signal_series,
    user_windows,
    waveforms,
)
from wardbeat.plans.inputs import lake_readings, waveform_readings
from wardbeat.settings import ALERT_WINDOW_MS
from wardbeat.storage import next_run_folder, store


def patient_minute_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect readings into one ordered waveform row per patient, minute and lead, for viewers and signal tools."""
    return signal_series.minute_waveforms(lake_readings(spark, data_dir, "patient_id"))


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shape features per monitor and 10-second window, as an example of a user-defined window function."""
    readings = lake_readings(spark, data_dir)
    window_func = user_windows.shape_features
    schema = user_windows.SHAPE_SCHEMA
    return user_windows.apply_to_windows(
        readings, "monitor_id", ALERT_WINDOW_MS, window_func, schema
    )


def signal_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each monitor's signal statistics per 10 seconds, minute, hour and day, for multi-resolution charts."""
    rollups = signal_series.rollups(lake_readings(spark, data_dir))
    return store(
        rollups, f"{next_run_folder(spark, output, 'signal')}/rollups", "window_s"
    )


def signal_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each monitor's signal to a one-second grid, interpolating short gaps and leaving long ones empty."""
    return signal_series.interpolate_gaps(lake_readings(spark, data_dir))


def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained runs of zero signal, which the voltage-spike alert cannot detect."""
    return signal_series.flat_runs(lake_readings(spark, data_dir))


def signal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's daily signal percentiles, as a basis for per-patient alert thresholds."""
    return signal_levels.daily_percentiles(lake_readings(spark, data_dir, "patient_id"))


def clipped_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitor's baseline and noise after clipping outliers, to find monitors that need calibration."""
    return signal_levels.noise_floor(lake_readings(spark, data_dir))


def baseline_wander_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove baseline wander from full-rate waveforms by subtracting a centred one-second moving average."""
    return waveforms.remove_baseline(waveform_readings(spark, data_dir))


def heartbeat_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heartbeats in full-rate waveforms, each with its RR interval from the previous beat."""
    return waveforms.heartbeats(waveform_readings(spark, data_dir)).drop("rr_change_ms")


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate and heart rate variability per monitor and five-minute window."""
    return waveforms.rate_variability(
        waveforms.heartbeats(waveform_readings(spark, data_dir))
    )


def heart_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more beats above 100 or below 60 bpm, which a voltage threshold cannot detect."""
    return waveforms.rate_episodes(waveform_readings(spark, data_dir))


def mains_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure 50 and 60 Hz mains interference in full-rate waveforms, to find poorly grounded monitors."""
    return waveforms.mains_hum(waveform_readings(spark, data_dir))


def wave_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PR, QRS and QT intervals of each heartbeat, with its patient and lead."""
    return beat_shapes.measure_beats(waveform_readings(spark, data_dir)).drop("shape")


def wave_interval_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median intervals per patient, lead and day, to reveal QT or PR prolongation."""
    return beat_shapes.interval_trends(
        beat_shapes.measure_beats(waveform_readings(spark, data_dir))
    )
