"""Shared file system utilities: job output directories and Parquet checkpoints that truncate lineage."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardbeat.session import is_local


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the file and directory names directly under `folder`, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would take far longer than the listing.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("/\n")
    )
    return [path.rpartition("/")[2] for path in listing.split("/\n") if path]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files from `source` to `target` one at a time, so that a retry resumes an interrupted move."""
    fs, _ = _locate(spark, target)
    make_folder(spark, target)
    for name in list_names(spark, source):
        source_path, target_path = (
            _locate(spark, f"{folder}/{name}")[1] for folder in (source, target)
        )
        if not (fs.exists(target_path) or fs.rename(source_path, target_path)):
            raise OSError(f"could not move {name} from {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbeat-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """The caller's output folder or, without one, a new folder under `spark.checkpoint.dir`."""
    return output or f"{_get_checkpoint_root(spark)}/{label}-{uuid4().hex}"


def next_run_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return the next `run=<n>` path (from 1) under `resolve_output_folder`, for jobs with self-contained runs."""
    output = resolve_output_folder(spark, output, label)
    runs = [
        int(name.removeprefix("run="))
        for name in list_names(spark, output)
        if re.fullmatch(r"run=\d+", name)
    ]
    return f"{output}/run={max(runs, default=0) + 1}"


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return single_row_df(spark).select(*columns).limit(0)


class ManagedPath:
    """A file or directory created by this run. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _locate(spark, path)

    def discard(self) -> None:
        """Recursively delete the path immediately."""
        self._system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def new_temp_path(spark: SparkSession, parent: str, label: str) -> ManagedPath:
    """Return a unique path under `parent` without creating it."""
    return ManagedPath(spark, f"{parent}/{label}-{uuid4().hex}")


def publish_text(spark: SparkSession, path: str, text: str) -> ManagedPath:
    """Write a small text file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _locate(spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
    return ManagedPath(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple sinks. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame) -> tuple[DataFrame, ManagedPath]:
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, _get_checkpoint_root(spark), "step")
    rows.write.parquet(temp_dir.path)
    temp_dir.discard_at_exit()
    return spark.read.schema(rows.schema).parquet(temp_dir.path), temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once into a table under `spark.checkpoint.dir`, and read from there.

    Unlike a cache, the table survives the loss of executors, and its readers get column pruning and a true size
    for planning joins.
    """
    return _materialize_to_parquet(rows)[0]


class IterationCheckpoint:
    """Materializes the state of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: ManagedPath | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. The previous checkpoint is deleted and can no longer be read."""
        materialized, temp_dir = _materialize_to_parquet(rows)
        if self._folder:
            self._folder.discard()
        self._folder = temp_dir
        return materialized


def store(
    rows: DataFrame, path: str, *partition_by: str, rows_per_file: int = 0
) -> DataFrame:
    """Write a new Snappy-compressed Parquet table and read it back. Fail if `path` already exists."""
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy=partition_by, compression="snappy"
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
