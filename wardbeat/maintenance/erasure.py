"""Erasing one patient from copies of the lake, the alert table and the archive bucket."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    md5,
    substring_index,
    when,
)

from wardbeat.functions import object_names as names
from wardbeat.functions.columns import ColumnOrName, sum_or_zero
from wardbeat.functions.text import normalize_id
from wardbeat.operators.bucket_checks import data_name
from wardbeat.operators.parquet_objects import (
    is_reading,
    rewrite_without_patient,
    unpack_objects,
)
from wardbeat.storage import materialize, store


def _is_patient(value: ColumnOrName, patient_id: str) -> Column:
    return normalize_id(value).eqNullSafe(normalize_id(lit(patient_id)))


def _build_audit_row(
    name: str, before: DataFrame, held: Column, removed: Column, after: DataFrame
) -> DataFrame:
    """One row of the account. `held` and `removed` count the entries that each row of `before` stands for."""
    counts = before.agg(
        sum_or_zero(held).alias("rows_before"),
        sum_or_zero(removed).alias("rows_removed"),
    )
    return counts.select(
        lit(name).alias("store"),
        "*",
        after.agg(count("*")).scalar().alias("rows_after"),
    )


def _erase_rows(name: str, rows: DataFrame, patient_id: str, output: str) -> DataFrame:
    matches = _is_patient("patient_id", patient_id)
    return _build_audit_row(
        name,
        rows,
        lit(1),
        matches.cast("int"),
        store(rows.where(~matches), f"{output}/{name}"),
    )


def _erase_objects(objects: DataFrame, patient_id: str, output: str) -> list[DataFrame]:
    in_own_folder = names.is_in_patient_folder() & _is_patient(
        substring_index("object_name", "/", 1), patient_id
    )
    searched = materialize(rewrite_without_patient(objects, patient_id))
    store(
        searched.where(col("row_count").isNull() & ~in_own_folder).select(
            "object_name"
        ),
        f"{output}/unsearchable",
    )

    new_bytes = col("new_bytes")
    rewritten = searched.where(new_bytes.isNotNull() & ~in_own_folder)
    # Stored on their own, these few files have a known size, which usually spares the bucket a shuffle.
    rewritten = materialize(
        rewritten.select(col("object_name").alias("data_name"), new_bytes)
    )
    renewal = when(
        names.is_sidecar(), names.sidecar_bytes(md5(new_bytes), "data_name")
    ).otherwise(new_bytes)
    # Leftovers belong to no data object. They join by their own name, since a null would send them all to one task.
    remaining = objects.where(~in_own_folder).withColumn(
        "data_name", coalesce(data_name(), "object_name")
    )
    remaining = remaining.join(rewritten, "data_name", "left").select(
        "object_name",
        when(new_bytes.isNull(), col("modified_ts"))
        .otherwise(current_timestamp())
        .alias("modified_ts"),
        coalesce(renewal, "object_bytes").alias("object_bytes"),
        "tags",
    )
    copy = store(remaining, f"{output}/objects")

    erased_readings = when(in_own_folder, col("row_count")).otherwise(col("removed"))
    readings_left = unpack_objects(copy).where(is_reading())
    return [
        _build_audit_row("objects", objects, lit(1), in_own_folder.cast("int"), copy),
        _build_audit_row(
            "archived_readings",
            searched,
            col("row_count"),
            erased_readings,
            readings_left,
        ),
    ]


def erase_patient(
    patient_id: str, lake: DataFrame, alerts: DataFrame, objects: DataFrame, output: str
) -> DataFrame:
    """Write the stores without the patient, and return the stored `account` of what was removed from each.

    An id matches whatever its ASCII case and surrounding blanks. Other patients' files that held such readings are
    rewritten and their sidecars renewed; all other objects stay byte for byte. Broken files can't be searched, and
    are listed in `unsearchable` for a person to decide on.
    """
    if not patient_id.strip():
        raise ValueError("the patient to erase must be named")
    accounts = [
        _erase_rows("lake", lake, patient_id, output),
        _erase_rows("alerts", alerts, patient_id, output),
        *_erase_objects(objects, patient_id, output),
    ]
    return store(reduce(DataFrame.union, accounts), f"{output}/account")
