"""Message topics backed by a Kafka cluster, or by Parquet directories that emulate one.

Both return rows in the message schema, so jobs are independent of the backend.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from wardbeat import storage
from wardbeat.operators.joins import lookup_join
from wardbeat.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    PARTITION_COLUMNS,
    ROOM_TOPIC_SUFFIX,
)
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.tables import stream_parquet, table_path

KAFKA_FORMAT = "kafka"

# Partition columns come last, in directory order, which is required to start a stream on an empty directory.
_FOLDER_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_ts timestamp, msg_key binary, msg_value binary, "
    "publisher bigint, batch_id bigint, topic string"
)

# `monotonically_increasing_id` stores the row number within a task in the lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33
_PARTITIONS_PER_PUBLISHER = 1 << 31


class Topics(Protocol):
    """An interface for reading and publishing messages. If `topics` is None, all room topics are read."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all currently available messages."""

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the topics from their earliest offsets."""

    def stream_new(self, topics: Sequence[str] | None, offsets_dir: str) -> DataFrame:
        """Stream the topics from their latest offsets, which may be persisted in `offsets_dir`."""

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish each row's msg_key and msg_value to its topic. Batch IDs are scoped to `publisher`."""


@dataclass(frozen=True)
class TopicFolder:
    """A Parquet-backed `Topics`: either a table of recorded messages, or publisher output partitioned by topic."""

    spark: SparkSession
    path: str

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, name: str) -> "TopicFolder":
        """Open the topics recorded in an input table."""
        return cls(spark, table_path(data_dir, name))

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "TopicFolder":
        """Create an output directory that can be read before any message is published."""
        storage.make_folder(spark, path)
        return cls(spark, path)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all currently available messages."""
        return _filter_topics(
            self.spark.read.schema(_FOLDER_SCHEMA).parquet(self.path), topics
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the directory from its earliest message."""
        return _filter_topics(
            stream_parquet(self.spark, self.path, _FOLDER_SCHEMA), topics
        )

    def stream_new(self, topics: Sequence[str] | None, offsets_dir: str) -> DataFrame:
        """Stream the messages after the end offsets saved when `offsets_dir` was first used."""
        offsets = BatchTable(
            self.spark,
            offsets_dir,
            "topic string, partition_id bigint, seen bigint",
            keeps_empty=True,
        )
        if not offsets.has(0):
            offsets.write(
                self.read(topics)
                .groupBy(*PARTITION_COLUMNS)
                .agg(F.max("msg_offset").alias("seen")),
                0,
            )
        messages = lookup_join(
            self.stream(topics), offsets.read_batch(0), PARTITION_COLUMNS, how="left"
        )
        return messages.where(
            col("seen").isNull() | (col("msg_offset") > col("seen"))
        ).drop("seen")

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish a batch exactly once. Each publisher task maps to a partition whose offsets increase across batches."""
        publisher_id = crc32(publisher.encode())
        records = messages.withColumns(
            {
                "partition_id": spark_partition_id().cast("bigint")
                + publisher_id * _PARTITIONS_PER_PUBLISHER,
                "msg_offset": monotonically_increasing_id() % _OFFSETS_PER_BATCH
                + batch_id * _OFFSETS_PER_BATCH,
                "broker_ts": current_timestamp(),
            }
        )
        # Consumers read any visible file, so commit the batch to a hidden outbox first.
        target_dir = f"{self.path}/publisher={publisher_id}/batch_id={batch_id}"
        outbox = BatchTable(
            self.spark, f"{self.path}/_outbox/{publisher_id}", MESSAGE_SCHEMA, ["topic"]
        )
        if outbox.has(batch_id) or outbox.write(records, batch_id):
            committed_dir = outbox.batch_path(batch_id)
            for topic_dir in storage.list_names(self.spark, committed_dir):
                storage.move_files(
                    self.spark,
                    f"{committed_dir}/{topic_dir}",
                    f"{target_dir}/{topic_dir}",
                )


def _filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    messages = messages.select(*MESSAGE_COLUMNS)
    return (
        messages if topics is None else messages.where(col("topic").isin(list(topics)))
    )


@dataclass(frozen=True)
class KafkaCluster:
    """A `Topics` using the `spark-sql-kafka-0-10` connector. `options` are passed to both its source and sink."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return self._load(self.spark.read, topics, "earliest")

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the topics from their earliest offsets."""
        return self._load(self.spark.readStream, topics, "earliest")

    def stream_new(self, topics: Sequence[str] | None, offsets_dir: str) -> DataFrame:
        """Stream the topics from their latest offsets. Spark checkpoints those, so `offsets_dir` is unused."""
        return self._load(self.spark.readStream, topics, "latest")

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish a batch with at-least-once delivery: a replayed batch is sent to Kafka again."""
        records = messages.select(
            "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format(KAFKA_FORMAT).mode("append").options(
            **self._connection
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: Sequence[str] | None,
        start: str,
    ) -> DataFrame:
        subscription = (
            {"subscribePattern": f".+{ROOM_TOPIC_SUFFIX}"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        records = (
            reader.format(KAFKA_FORMAT)
            .options(**subscription, startingOffsets=start)
            .load(**self._connection)
        )
        columns = [
            "topic",
            col("partition").cast("bigint"),
            "offset",
            "timestamp",
            "key",
            "value",
        ]
        return records.select(*columns).toDF(*MESSAGE_COLUMNS)
