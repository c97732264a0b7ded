"""Limit partition sizes so that more readings produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. A reading takes about 5 bytes in a file and 20 in a shuffle, but about 200 in
a sort or a hash table, so a default-sized task would need gigabytes of memory.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
SPLIT_BYTES = 8 << 20
SHUFFLE_BYTES = 16 << 20

# Pack the same number of small files into a split as Spark does by default.
_FILES_PER_SPLIT = 32


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and return the number of tasks needed to process them."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _small_task_settings(spark: SparkSession) -> dict[str, int]:
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // _FILES_PER_SPLIT,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
    }
    current = {key: spark.conf.get(key, None) for key in limits}
    return {
        key: min(limit, _parse_byte_size(current[key])) if current[key] else limit
        for key, limit in limits.items()
    }


def small_task_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark` and the `small_tasks` size limits applied permanently."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder may have left application-level configs in `spark`, which cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, size in _small_task_settings(spark).items():
        session.conf.set(key, size)
    return session


@contextmanager
def small_tasks(spark: SparkSession, shuffle_tasks: int = 1) -> Iterator[None]:
    """Cap scan and shuffle partition sizes inside a `with` block, keeping any smaller sizes already configured.

    Shuffles start with at least `shuffle_tasks` partitions; adaptive query execution then coalesces the small ones.
    """
    size_conf = _small_task_settings(spark)
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = {
        key: spark.conf.get(key, None) for key in (*size_conf, partitions_key)
    }
    try:
        for key, size in size_conf.items():
            spark.conf.set(key, size)
        spark.conf.set(
            partitions_key, max(shuffle_tasks, int(spark.conf.get(partitions_key)))
        )
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
