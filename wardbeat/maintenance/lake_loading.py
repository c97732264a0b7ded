"""Load gateway readings into a lake table. Each load is atomic, even on an object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_finite
from wardbeat.functions.times import parse_time_ms, utc_day
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.sources.batch_tables import Attempt, BatchTable


class GatewayLake:
    """Raw gateway readings partitioned by `day`, which is null for readings without a timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark, path, f"{TABLE_SCHEMAS['gateway_readings']}, day date", ["day"]
        )

    def stage(self, readings: DataFrame, batch_id: int) -> Attempt:
        """Stage a batch's files. They aren't visible to readers until committed."""
        by_day = readings.withColumn("day", utc_day(parse_time_ms("created"))).hint(
            "rebalance", "day"
        )
        return self.table.stage(by_day, batch_id)

    def load(self, readings: DataFrame, batch_id: int) -> None:
        """Stage and commit a batch unless `batch_id` is already committed. Files from failed attempts are never read."""
        if not self.table.has(batch_id):
            self.stage(readings, batch_id).commit()

    def days(self) -> DataFrame:
        """Return the table's current reading count, distinct ID count and sum of finite signals per day."""
        signal_sum = sum_or_zero(when(is_finite(), col("ecg_signal"))).alias(
            "signal_sum"
        )
        counts = count("*").alias("readings"), count_distinct("reading_id").alias(
            "distinct_ids"
        )
        return self.table.read().groupBy("day").agg(*counts, signal_sum)
