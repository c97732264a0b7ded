"""Compute MD5 checksums of a job's Parquet output files on the executors."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, md5, substring_index

from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.object_names import checksum_line
from wardbeat.sources.bucket import resolve_arrow_path
from wardbeat.storage import empty_table

CHECKSUM_SCHEMA = "file string, md5 string, md5_line string"

# Each file is hashed as a single binary value, which Spark limits to 2 GB. This row limit keeps files well below that.
MAX_ROWS_PER_FILE = 16_000_000


def relative_file_path(depth: int) -> Column:
    """Return the last `depth` components of each row's source file path."""
    return substring_index("_metadata.file_path", "/", -depth)


def _compute_checksums(
    spark: SparkSession, folders: Sequence[str], depth: int, md5_expr: Column
) -> DataFrame:
    if not folders:
        return empty_table(spark, CHECKSUM_SCHEMA)
    files = spark.read.format("binaryFile").load(
        list(folders), pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    checksums = evaluate_once(
        files.withColumn("file", relative_file_path(depth)), "md5", md5_expr
    )
    return checksums.select(
        "file", "md5", checksum_line("md5", "file").alias("md5_line")
    )


def file_checksums(
    spark: SparkSession, folders: Sequence[str], depth: int = 1
) -> DataFrame:
    """Return one `CHECKSUM_SCHEMA` row per Parquet file under `folders`, with `file` from `relative_file_path`."""
    return _compute_checksums(spark, folders, depth, md5("content"))


def streamed_checksums(
    spark: SparkSession, folders: Sequence[str], depth: int = 1
) -> DataFrame:
    """Compute `file_checksums` for files of any size by reading them in chunks with Arrow."""

    def compute_md5(path: str) -> str:
        fs, file_path = resolve_arrow_path(path)
        with fs.open_input_stream(file_path, compression=None) as stream:
            return hashlib.file_digest(stream, "md5").hexdigest()

    @arrow_udf("string")
    def md5_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(compute_md5, paths.to_pylist()), pa.string())

    return _compute_checksums(spark, folders, depth, md5_udf("path"))
