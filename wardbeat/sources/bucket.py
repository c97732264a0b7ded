"""Read and write an object store bucket, or any directory, as a DataFrame with one row per object."""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.types import StructType

from wardbeat import storage
from wardbeat.functions.object_names import DATA_SUFFIX
from wardbeat.operators.arrow_groups import register_pickle_by_value
from wardbeat.schemas import OBJECT_SCHEMA, reading_schema
from wardbeat.sources.tables import read_table, spread

register_pickle_by_value(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ENTRY_SCHEMA = "object_name string, modified_ts timestamp, is_folder boolean"
_BATCH_BYTES = 16 << 20


def read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucket contents from the archive_objects table, repartitioned by object name."""
    return spread(read_table(spark, data_dir, "archive_objects"), "object_name")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow filesystem and path. Credentials come from the executor environment."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def list_bucket(spark: SparkSession, root: str) -> DataFrame:
    """List the object_name and modified_ts of every file under `root`, such as `s3a://bucket`.

    The listing is distributed across executors by top-level directory. Spark's built-in listing would collect it in
    one process, and skip empty files and names that start with '_' or '.'.
    """
    root = storage.qualify_path(spark, root)
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root_df = storage.single_row_df(spark).selectExpr(
        "'' object_name", "timestamp(NULL) modified_ts", "true is_folder"
    )
    top_level = root_df.mapInArrow(
        partial(_expand_folders, root=root, recursive=False), _ENTRY_SCHEMA
    )
    entries = top_level.repartition(num_tasks, "object_name").mapInArrow(
        partial(_expand_folders, root=root), _ENTRY_SCHEMA
    )
    return (
        entries.where(~col("is_folder"))
        .drop("is_folder")
        .repartition(num_tasks, "object_name")
    )


def read_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Read every file from `list_bucket` into `OBJECT_SCHEMA`. Tags are null because filesystems don't expose them."""
    download = partial(_download_objects, root=storage.qualify_path(spark, root))
    files = list_bucket(spark, root).mapInArrow(
        download, "object_name string, modified_ts timestamp, object_bytes binary"
    )
    return files.select("*", null_tags())


def stream_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files under `root` as they arrive. Spark's file source skips empty and hidden files."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(root, recursiveFileLookup=True)
    )
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("object_name"),
        col("modificationTime").alias("modified_ts"),
        col("content").alias("object_bytes"),
        null_tags(),
    )


def read_bucket_readings(
    spark: SparkSession, root: str, ignore_corrupt_files: bool = False
) -> DataFrame:
    """Load readings directly from the Parquet files under `root`, with column pruning and predicate pushdown.

    Numeric columns use widened types that are compatible with every writer's files. A corrupt file fails the query
    unless `ignore_corrupt_files` is set, which skips all unreadable files.
    """
    schema = reading_schema("timestamp", signal_type="double", rate_type="bigint")
    reader = spark.read.schema(schema).option(
        "ignoreCorruptFiles", ignore_corrupt_files
    )
    return reader.parquet(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{DATA_SUFFIX}"
    )


def upload(objects: DataFrame, root: str) -> DataFrame:
    """Lazily upload each object under `root`, in row order within each task, and list it with an `is_new` flag.

    Existing objects are skipped, so task retries and reruns are idempotent. Tags are sent as object metadata, which
    only some stores persist.
    """
    upload_batches = partial(
        _upload_batches, root=storage.qualify_path(objects.sparkSession, root)
    )
    return objects.mapInArrow(
        upload_batches, f"{objects.drop('object_bytes').schema.toDDL()}, is_new boolean"
    )


def null_tags() -> Column:
    """Return a typed null `tags` column for untagged objects."""
    return (
        lit(None).cast(StructType.fromDDL(OBJECT_SCHEMA)["tags"].dataType).alias("tags")
    )


def _upload_object(
    system: FileSystem,
    base_path: str,
    object_name: str,
    object_bytes: bytes,
    tags: dict[str, str] | None,
) -> bool:
    if {"", ".", ".."} & set(object_name.split("/")):
        raise ValueError(f"{object_name!r} names no file inside the bucket")
    path = f"{base_path}/{object_name}"
    if system.get_file_info(path).type != FileType.NotFound:
        return False
    folder = path.rpartition("/")[0]
    # Object store uploads are atomic. Other filesystems need a hidden temporary file and a rename.
    write_path = (
        f"{folder}/.{uuid4().hex}" if system.type_name in ("local", "hdfs") else path
    )
    if write_path != path:
        system.create_dir(folder)
    metadata = {key: value for key, value in (tags or {}).items() if value is not None}
    with system.open_output_stream(
        write_path, compression=None, metadata=metadata
    ) as stream:
        stream.write(object_bytes)
    if write_path != path:
        system.move(write_path, path)
    return True


def _upload_batches(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for batch in batches:
        files = batch.select(["object_name", "object_bytes", "tags"]).to_pylist()
        is_new = [_upload_object(fs, base_path, **file) for file in files]
        yield batch.drop_columns("object_bytes").append_column(
            "is_new", pa.array(is_new, pa.bool_())
        )


def _expand_folders(
    batches: Iterable[pa.RecordBatch], root: str, recursive: bool = True
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with a listing of its contents."""
    fs, base_path = resolve_arrow_path(root)
    bucket_fs = SubTreeFileSystem(base_path, fs)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch.filter(batch["is_folder"])["object_name"].to_pylist():
            file_infos = bucket_fs.get_file_info(
                FileSelector(folder, recursive=recursive)
            )
            entries = [
                (info.path, info.mtime, info.type == FileType.Directory)
                for info in file_infos
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(batch.schema))
            )


def _download_objects(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_read, name in enumerate(batch["object_name"].to_pylist(), start=1):
            with fs.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or num_read == batch.num_rows:
                yield batch[num_read - len(contents) : num_read].append_column(
                    "object_bytes", pa.array(contents)
                )
                contents, buffered_bytes = [], 0
