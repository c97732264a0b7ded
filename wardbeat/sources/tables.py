"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbeat import storage
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.task_sizes import small_task_session, small_tasks


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_in_small_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table so that every scan uses small input splits, without changing the session's config.

    A scan takes its split size from the session that opened the files. The union with an empty DataFrame, which the
    optimizer removes, rebinds the scan to the caller's session.
    """
    df = read_table(small_task_session(spark), data_dir, name)
    return storage.empty_table(spark, TABLE_SCHEMAS[name]).union(df)


def read_schema_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of schema files into the columns of the schema_files table."""
    files = spark.read.text(folder, wholetext=True)
    return files.select("_metadata.file_name", col("value").alias("file_text"))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet directory or file. The file source rejects a single file, so it is passed as an exact glob."""
    if storage.is_file(spark, path):
        folder, _, name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return spark.readStream.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. The first micro-batch contains all existing rows."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` across all cores, adding partitions as the input grows, regardless of row group size.

    A later shuffle can't split the block that one task sends to one partition, so rows that fan out must start in
    small partitions.
    """
    spark = df.sparkSession
    with small_tasks(spark):
        num_splits = df.select("*").rdd.getNumPartitions()
    return df.repartition(max(num_splits, spark.sparkContext.defaultParallelism), key)
