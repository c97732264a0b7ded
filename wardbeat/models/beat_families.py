"""Cluster each patient's heartbeats into families by waveform shape.

Beats are pre-aggregated into the cells of a coarse grid by quantizing their shape. The fixed grid size bounds the
number of rows to cluster regardless of how many beats a patient has, and avoids pairwise beat comparisons.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, lit, rint, when

from wardbeat.functions.columns import sum_or_zero
from wardbeat.operators.arrow_groups import register_pickle_by_value
from wardbeat.operators.beat_shapes import SHAPE_OFFSETS_MS

register_pickle_by_value(__name__)

UNCLASSIFIED = 0

# A cell is keyed by the amplitude on each side of the R peak, in the ST segment and in the T wave.
# Each amplitude is quantized to one of 7 levels, in quarters of the R peak amplitude, giving at most 2,401 cells.
_LANDMARKS_MS = (-24, 32, 72, 216)
_LEVELS_PER_PEAK = 4
_MAX_LEVEL = 3

_FAMILY_SCHEMA = (
    "patient_id string, lead string, family_no int, beats bigint, share double, first_ms bigint, last_ms bigint, "
    "template array<float>"
)


def _quantize_shape() -> Column:
    shape = col("shape")
    peak = greatest(F.abs(shape[SHAPE_OFFSETS_MS.index(0)]), lit(0.1))
    levels = [
        rint(shape[SHAPE_OFFSETS_MS.index(offset)] / peak * _LEVELS_PER_PEAK)
        for offset in _LANDMARKS_MS
    ]
    return array(
        *[
            greatest(lit(-_MAX_LEVEL), least(level, lit(_MAX_LEVEL))).cast("int")
            for level in levels
        ]
    )


def _cluster_cells(cells: pd.DataFrame, min_correlation: float) -> pd.DataFrame:
    """Cluster greedily: seed each family with the largest unassigned cell and add all correlated unassigned cells."""
    cells = cells.sort_values(
        ["beats", "first_ms"], ascending=[False, True], ignore_index=True
    )
    shape_sums = np.stack(cells["shape_sum"].to_list())
    centred = shape_sums - shape_sums.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(
        min=1e-12
    )

    def aggregate_family(is_member: np.ndarray) -> dict[str, object]:
        totals = (
            cells[is_member]
            .agg({"beats": "sum", "first_ms": "min", "last_ms": "max"})
            .to_dict()
        )
        return totals | {
            "template": (shape_sums[is_member].sum(axis=0) / totals["beats"]).astype(
                np.float32
            )
        }

    is_missing_shape = cells["cell"].isna().to_numpy()
    is_unassigned, families = ~is_missing_shape, []
    while is_unassigned.any():
        seed_index = is_unassigned.argmax()
        is_member = is_unassigned & (
            unit_vectors @ unit_vectors[seed_index] >= min_correlation
        )
        is_member[seed_index] = True
        is_unassigned &= ~is_member
        families.append(aggregate_family(is_member))
    families.sort(key=lambda family: (-family["beats"], family["first_ms"]))
    ranked = [
        family | {"family_no": rank} for rank, family in enumerate(families, start=1)
    ]
    if is_missing_shape.any():
        ranked.append(
            aggregate_family(is_missing_shape)
            | {"family_no": UNCLASSIFIED, "template": None}
        )
    return pd.DataFrame(ranked).assign(
        patient_id=cells["patient_id"][0],
        lead=cells["lead"][0],
        share=lambda pdf: pdf["beats"] / pdf["beats"].sum(),
    )


def shape_families(beats: DataFrame, min_correlation: float = 0.9) -> DataFrame:
    """Return one row per patient, lead and beat family, numbered largest first, with the mean shape as `template`.

    `beats` is the output of `measure_beats`. Incompletely recorded beats cannot be compared, so they are assigned to
    the `UNCLASSIFIED` family, which has no template.
    """
    shape_sum = array(
        *[sum_or_zero(col("shape")[index]) for index in range(len(SHAPE_OFFSETS_MS))]
    )
    cells = beats.groupBy(
        "patient_id",
        "lead",
        when(col("shape").isNotNull(), _quantize_shape()).alias("cell"),
    ).agg(
        count("*").alias("beats"),
        F.min("beat_ms").alias("first_ms"),
        F.max("beat_ms").alias("last_ms"),
        shape_sum.alias("shape_sum"),
    )

    def cluster_group(lead_cells: pd.DataFrame) -> pd.DataFrame:
        return _cluster_cells(lead_cells, min_correlation)

    return cells.groupBy("patient_id", "lead").applyInPandas(
        cluster_group, _FAMILY_SCHEMA
    )
