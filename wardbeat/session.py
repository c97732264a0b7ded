"""SparkSession helpers. Jobs run in any session; `build_session` only provides recommended defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's stages generate more classes than the default cache size of 100, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Telemetry compresses about 30x, so in local mode even a small file is worth splitting across cores.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share one process's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("wardbeat").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        _apply_config_defaults(
            spark, {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
        )
    return spark


def _apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset session config keys for the duration of a `with` block."""
    applied_keys = _apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
