"""Tests for tables, topics, replays and temporary storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import create_df, ms_to_datetime
from wardbeat import storage
from wardbeat.schemas import MESSAGE_SCHEMA
from wardbeat.sources.batch_tables import BatchTable, VersionedTable
from wardbeat.sources.database import embedded_database
from wardbeat.sources.topics import KafkaCluster, TopicFolder
from wardbeat.streaming.runner import drain_to_table

OUTGOING_SCHEMA = "topic string, msg_key binary, msg_value binary"


def test_batch_write_is_idempotent_and_rejects_mismatched_retry(spark, output):
    table = BatchTable(spark, output, "id bigint")
    assert not table.write(spark.range(0), 0)
    assert table.write(spark.range(2), 1) and table.write(spark.range(2), 1)
    with pytest.raises(RuntimeError, match="holds 2 rows"):
        table.write(spark.range(3), 1)
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    assert_same_rows(spark.read.parquet(output).select("id"), [(0,), (1,)])
    assert table.next_batch_id() == 2


@pytest.mark.usefixtures("no_folder_renames")
def test_uncommitted_batch_is_invisible_and_retry_commits_without_moving_files(
    spark, output
):
    table = BatchTable(spark, output, "id bigint, part bigint", ["part"])
    batch_df = spark.range(4).withColumn("part", col("id") % 2)
    table.write(batch_df, 0)
    table.stage(batch_df, 1)
    assert table.read().count() == 4 and not table.has(1)
    staged_retry = table.stage(batch_df, 1)
    inodes_before_commit = {
        path: path.stat().st_ino for path in Path(output).rglob("*")
    }
    staged_retry.commit()
    assert_same_rows(table.read().groupBy("batch_id").count(), [(0, 4), (1, 4)])
    assert (
        inodes_before_commit.items()
        <= {path: path.stat().st_ino for path in Path(output).rglob("*")}.items()
    )
    with pytest.raises(FileExistsError):
        table.stage(batch_df, 1).commit()


def test_versioned_table_returns_latest_version_of_each_partition(spark, output):
    table = VersionedTable(spark, output, "note string, part int", ["part"])
    for batch_id, rows in enumerate(
        [[("old", 1), ("kept", 2)], [("newer", 1)], [("newest", 1)]]
    ):
        table.write(create_df(spark, rows, table.schema), batch_id)
    assert_same_rows(table.current(), [("newest", 1), ("kept", 2)])
    assert rows_of(table.current([1], before=2)) == [("newer", 1)]
    assert table.superseded_folders() == [f"{table.batch_path(0)}/part=1"]


def test_stream_on_empty_topic_folder_reads_messages_published_later(spark, output):
    topics = TopicFolder.create(spark, f"{output}/topics")
    stream_df = topics.stream(["007_room"])
    topics.publish(
        create_df(
            spark, [("007_room", b"k", b"v"), ("other", None, b"w")], OUTGOING_SCHEMA
        ),
        "test",
        0,
    )
    assert rows_of(
        drain_to_table(stream_df, output, "seen").select("topic", "msg_value")
    ) == [("007_room", b"v")]


def test_kafka_records_map_to_messages_and_back(spark, tmp_path, monkeypatch):
    sent_path = tmp_path / "sent.json"
    arrival_ts = ms_to_datetime(5)

    # Fake data source with the Kafka connector's schema. Its single record echoes the options it received.
    class FakeKafkaConnector(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return "made_up_connector"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield b"k", json.dumps(
                dict(self.options)
            ).encode(), "ICU_room", 3, 7, arrival_ts

        def write(self, records):
            for record in records:
                fields = [record.topic, record.key.decode(), record.value.decode()]
                sent_path.write_text(json.dumps([*fields, dict(self.options)]))
            return WriterCommitMessage()

    spark.dataSource.register(FakeKafkaConnector)
    monkeypatch.setattr(
        "wardbeat.sources.topics.KAFKA_FORMAT", FakeKafkaConnector.name()
    )
    cluster = KafkaCluster(spark, "broker.example:9092")
    bootstrap_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    messages_df = cluster.read(["ICU_room", "ICC_room"])
    [(*metadata, options_json)] = rows_of(messages_df)
    assert metadata == ["ICU_room", 3, 7, arrival_ts, b"k"]
    assert json.loads(options_json) == bootstrap_options | {
        "subscribe": "ICU_room,ICC_room",
        "startingoffsets": "earliest",
    }
    for stream_df in (cluster.stream(), cluster.stream_new(None, "unused")):
        assert (
            stream_df.isStreaming
            and stream_df.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
        )
    cluster.publish(messages_df.withColumn("msg_value", lit(b"v")), "test", 0)
    assert json.loads(sent_path.read_text()) == [
        "ICU_room",
        "k",
        "v",
        bootstrap_options,
    ]


def test_cluster_session_requires_shared_storage_and_external_database():
    spark_context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.resolve_output_folder(cluster_session, None, "job")
    with pytest.raises(
        RuntimeError, match="spark.wardbeat.jdbc.url"
    ), embedded_database(cluster_session):
        pass
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.resolve_output_folder(cluster_session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
