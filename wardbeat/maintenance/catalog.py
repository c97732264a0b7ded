"""Expose a bucket's files as a single SQL table."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat import storage
from wardbeat.functions.object_names import infer_layout
from wardbeat.functions.times import utc_day
from wardbeat.operators.parquet_objects import READING, is_broken, unpack_objects
from wardbeat.operators.readings import with_event_time
from wardbeat.task_sizes import small_tasks

_DESCRIPTION = "The readings of an archive bucket, unpacked by wardbeat"

_PATIENT_DAYS = """
    SELECT layout, patient_id, day,
           count(*) AS readings,
           count(DISTINCT object_name) AS objects,
           min(signal) AS min_signal,
           max(signal) AS max_signal,
           avg(signal) AS mean_signal
    FROM (SELECT *, IF(abs(ecg_signal) < float('inf'), ecg_signal, NULL) AS signal FROM IDENTIFIER(:lake))
    WHERE patient_id IS NOT NULL AND day IS NOT NULL
    GROUP BY layout, patient_id, day
"""


def register_lake(objects: DataFrame, output: str, table: str) -> DataFrame:
    """Unpack the bucket into Parquet partitioned by day, register it as `table`, and return the corrupt file names.

    The table has the seven archive columns plus object_name, layout, event_ms and day. It is external, so dropping it
    keeps the data files. An existing table with the same name is replaced only if this function created it.
    """
    spark = objects.sparkSession
    rows = with_event_time(unpack_objects(objects), "timestamp")
    rows = rows.withColumns({"layout": infer_layout(), "day": utc_day("event_ms")})
    with small_tasks(spark):
        unpacked = storage.store(
            rows.hint("rebalance", "content", "day"), f"{output}/lake", "content", "day"
        )

    location = storage.qualify_path(spark, f"{output}/lake/content={READING}")
    storage.make_folder(spark, location)
    schema_ddl = rows.drop("content").schema.toNullable().toDDL()
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).description == _DESCRIPTION
    ):
        unregister_lake(spark, table)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet PARTITIONED BY (day) LOCATION :at COMMENT :about",
        {"name": table, "at": location, "about": _DESCRIPTION},
    )
    spark.catalog.recoverPartitions(table)
    return storage.store(
        unpacked.where(is_broken()).select("object_name"), f"{output}/broken_files"
    )


def unregister_lake(spark: SparkSession, table: str) -> None:
    """Drop a table created by `register_lake` from the catalog, keeping its data files."""
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})


def patient_days(spark: SparkSession, table: str) -> DataFrame:
    """Summarize readings by layout, patient and day, from a table created by `register_lake`."""
    return spark.sql(_PATIENT_DAYS, {"lake": table})
