"""Publishing stage: wrap each gateway reading in a message envelope and publish it to its room's topic."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat.operators.envelopes import encode_readings, select_unpublishable
from wardbeat.operators.schema_usage import load_field_list
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.topics import TopicFolder, Topics
from wardbeat.streaming.runner import StreamingJob


def room_topic_folder(spark: SparkSession, output: str) -> TopicFolder:
    """Return the default destination for room topics under `output`."""
    return TopicFolder.create(spark, f"{output}/room_topics")


def unpublished_readings(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of unpublishable readings and their rejection reasons under `output`."""
    return BatchTable(
        spark,
        f"{output}/unpublished",
        f"{TABLE_SCHEMAS['gateway_readings']}, reason string",
    )


def start_publishing(
    job: StreamingJob,
    gateway_readings: DataFrame,
    schema_files: DataFrame,
    destination: Topics | None = None,
) -> None:
    """Start publishing a stream of readings. A missing or invalid schema file raises before anything is written."""
    field_list = load_field_list(schema_files)
    destination = destination or room_topic_folder(job.spark, job.output)
    quarantine = unpublished_readings(job.spark, job.output)

    def publish_batch(readings: DataFrame, batch_id: int) -> None:
        quarantine.write(select_unpublishable(readings), batch_id)
        destination.publish(encode_readings(readings, field_list), job.output, batch_id)

    job.start("publish", gateway_readings.writeStream.foreachBatch(publish_batch))
