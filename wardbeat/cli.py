"""Run the ECG telemetry jobs and queries on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbeat.functions.times import utc_ms
from wardbeat.maintenance.alert_offload import alert_lake, offload_alerts
from wardbeat.maintenance.export import export_archive
from wardbeat.operators.bucket_checks import verify_checksums
from wardbeat.plans.catalogue import all_queries
from wardbeat.schemas import ALERT_TOPIC, ICU_TOPIC, TABLE_SCHEMAS
from wardbeat.session import build_session
from wardbeat.settings import WardSettings
from wardbeat.sources.archive import BY_MONITOR, BY_PATIENT
from wardbeat.sources.bucket import read_bucket_readings, read_bucket, stream_bucket
from wardbeat.sources.database import get_persistent_alert_table
from wardbeat.sources.tables import read_schema_folder, stream_parquet
from wardbeat.sources.topics import KafkaCluster, TopicFolder, Topics
from wardbeat.storage import store
from wardbeat.streaming.alert_tables import start_alert_sink
from wardbeat.streaming.alerting import start_alerting
from wardbeat.streaming.archiving import emit_names, start_archiving, window_archive
from wardbeat.streaming.bucket_loading import BucketLoader
from wardbeat.streaming.group_commits import COMMIT_INTERVAL_MS, GroupCommits
from wardbeat.streaming.idle_aware_alerting import start_idle_aware_alerting
from wardbeat.streaming.ingest import start_ingest
from wardbeat.streaming.publishing import start_publishing
from wardbeat.streaming.runner import StreamingJob
from wardbeat.streaming.schema_driven_loading import SchemaDrivenTable
from wardbeat.streaming.validating import start_validation
from wardbeat.streaming.ward import run_ward

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_KAFKA_PREFIX = "kafka://"
_LOCATION_HELP = f"a Parquet folder, or {_KAFKA_PREFIX}host:port"
_LAYOUTS = {"patient": BY_PATIENT, "monitor": BY_MONITOR}


def _resolve_topics(
    spark: SparkSession, place: str | None, args: argparse.Namespace
) -> Topics | None:
    if place and place.startswith(_KAFKA_PREFIX):
        return KafkaCluster(
            spark, place.removeprefix(_KAFKA_PREFIX), dict(args.kafka_option)
        )
    return TopicFolder(spark, place) if place else None


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _resolve_topics(spark, args.input, args).stream(args.topics)


def _create_group_commits(
    job: StreamingJob, args: argparse.Namespace
) -> GroupCommits | None:
    return (
        GroupCommits.of_job(job, args.group, args.commit_interval_ms)
        if args.group
        else None
    )


def _ward(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, alert on and archive every room's topic, and account for each message."""
    source = _resolve_topics(spark, args.input, args)
    destination = _resolve_topics(spark, args.publish_to, args)
    options = (
        args.topics,
        args.settings,
        destination,
        args.every,
        lambda job: _create_group_commits(job, args),
    )
    for account in run_ward(spark, source, args.output, *options).toLocalIterator():
        print(json.dumps(account.asDict()))


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an alert for each window with a voltage spike."""
    messages = _read_message_stream(spark, args)
    destination = _resolve_topics(spark, args.publish_to, args)
    with StreamingJob(spark, args.output, args.every) as job:
        if args.wait_for_slowest:
            start_idle_aware_alerting(
                job,
                messages,
                args.settings,
                destination,
                commits=_create_group_commits(job, args),
            )
        else:
            start_alerting(
                job,
                start_ingest(job, messages, _create_group_commits(job, args)),
                args.settings,
                destination,
            )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each closed window of readings as Parquet."""
    with StreamingJob(spark, args.output, args.every) as job:
        readings = start_ingest(
            job, _read_message_stream(spark, args), _create_group_commits(job, args)
        )
        print_names = partial(emit_names, emit=print) if args.print_names else None
        start_archiving(
            job, readings, args.settings, _LAYOUTS[args.by], print_names, args.bucket
        )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check each message against the schema that it carries."""
    with StreamingJob(spark, args.output, args.every) as job:
        start_validation(
            job, _read_message_stream(spark, args), _create_group_commits(job, args)
        )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load messages by the schemas that they carry into a table that adds its own columns."""
    with StreamingJob(spark, args.output, args.every) as job:
        SchemaDrivenTable(spark, args.output).start(
            job, _read_message_stream(spark, args)
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a gateway's readings, in envelopes, to their rooms' topics."""
    readings = stream_parquet(spark, args.readings, TABLE_SCHEMAS["gateway_readings"])
    destination = _resolve_topics(spark, args.publish_to, args)
    with StreamingJob(spark, args.output, args.every) as job:
        start_publishing(
            job, readings, read_schema_folder(spark, args.schemas), destination
        )


def _sink(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the alert topic's alerts into the database at spark.wardbeat.jdbc.url, or else a catalog table."""
    table = get_persistent_alert_table(spark, args.output, args.table)
    with StreamingJob(spark, args.output, args.every) as job:
        start_alert_sink(
            job,
            _resolve_topics(spark, args.input, args),
            table,
            args.topics,
            args.from_latest,
        )


def _offload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old alerts from the sink's table into a Parquet table."""
    offload_alerts(
        get_persistent_alert_table(spark, args.output, args.table),
        alert_lake(spark, args.output),
        args.before,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an archive's objects to a bucket as files of their own, each patient's with its MD5 sidecar."""
    written = export_archive(
        window_archive(spark, args.archive, _LAYOUTS[args.by]), args.bucket, args.day
    )
    print(f"{written} new objects in {args.bucket}")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a bucket's files into a lake table as their checksums are confirmed."""
    with StreamingJob(spark, args.output, args.every) as job:
        BucketLoader(spark, args.output).start(job, stream_bucket(spark, args.bucket))


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare a bucket's files with their sidecars; exit with 1 if any is changed or missing."""
    report = store(
        verify_checksums(read_bucket(spark, args.bucket), not args.in_place),
        args.report,
    )
    report.groupBy("status").count().show()
    return 0 if report.where(col("status").isin("CHANGED", "MISSING")).isEmpty() else 1


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        store(result, folder)
    else:
        result.show()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement in which the table ecg_lake holds the readings of a bucket's files."""
    read_bucket_readings(spark, args.bucket, args.skip_broken).createOrReplaceTempView(
        "ecg_lake"
    )
    _write_or_show(spark.sql(args.statement), args.result)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    options = {
        name: json.loads(value) if value.startswith("[") else value
        for name, value in args.set
    }
    _write_or_show(all_queries()[args.name](spark, args.data, **options), args.result)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} isn't NAME=VALUE")
    return name, value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardbeat", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")

    streams, windows, publishes, commits, answers = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    commits.add_argument(
        "--group",
        help="publish the job's positions, as this group's, in <output>/consumer_commits",
    )
    commits.add_argument(
        "--commit-interval-ms",
        type=int,
        default=COMMIT_INTERVAL_MS,
        help="default: %(default)s",
    )
    answers.add_argument(
        "--result",
        help="new folder for the result; without it, the first rows are shown",
    )
    streams.add_argument(
        "--output",
        required=True,
        help="folder for results and checkpoints; reuse it to resume",
    )
    streams.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every, say, '2 seconds'",
    )
    streams.add_argument(
        "--kafka-option",
        help="an option for Spark's Kafka source and sink",
        **assignments,
    )
    publishes.add_argument(
        "--publish-to",
        metavar="PLACE",
        help=f"{_LOCATION_HELP}; by default a folder under --output",
    )
    for setting in fields(WardSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        windows.add_argument(
            flag,
            type=setting.type,
            default=setting.default,
            help="default: %(default)s",
        )

    def command(
        run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = _docstring_summary(run)
        sub = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        sub.set_defaults(run=run)
        return sub

    def consumer(
        run: Command, topic: str | None, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = command(run, streams, *parents)
        sub.add_argument("--input", required=True, metavar="PLACE", help=_LOCATION_HELP)
        sub.add_argument(
            "--topics",
            nargs="+",
            default=[topic] if topic else None,
            help=f"default: {topic or 'all'}",
        )
        return sub

    consumer(_ward, None, windows, publishes, commits)
    consumer(_validate, ICU_TOPIC, commits)
    consumer(_ingest, None)
    alerts = consumer(_alerts, ICU_TOPIC, windows, publishes, commits)
    alerts.add_argument(
        "--wait-for-slowest",
        action="store_true",
        help="close windows by the slowest active partition",
    )
    archive = consumer(_archive, ICU_TOPIC, windows, commits)
    archive.add_argument("--by", choices=_LAYOUTS, default="patient")
    archive.add_argument(
        "--print-names",
        action="store_true",
        help="print the name of every stored object",
    )
    archive.add_argument(
        "--bucket", help="also put each object there, as a file of its own"
    )
    sink = consumer(_sink, ALERT_TOPIC)
    sink.add_argument("--table", default=ALERT_TOPIC)
    sink.add_argument(
        "--from-latest",
        action="store_true",
        help="without saved progress, skip what is already there",
    )

    publish = command(_publish, streams, publishes)
    publish.add_argument(
        "--readings", required=True, help="Parquet folder of gateway readings"
    )
    publish.add_argument("--schemas", required=True, help="folder of schema files")
    offload = command(_offload)
    offload.add_argument("--output", required=True, help="the --output of the sink")
    offload.add_argument("--table", default=ALERT_TOPIC)
    offload.add_argument(
        "--before", required=True, type=utc_ms, help="the cut-off, a UTC date or time"
    )
    command(_load, streams).add_argument("--bucket", required=True)
    export = command(_export)
    export.add_argument(
        "--archive", required=True, help="the --output of an archive job"
    )
    export.add_argument("--by", choices=_LAYOUTS, default="patient")
    export.add_argument(
        "--day",
        type=date.fromisoformat,
        help="only the windows that start on this UTC date",
    )
    export.add_argument("--bucket", required=True)
    verify = command(_verify)
    verify.add_argument("--bucket", required=True)
    verify.add_argument("--report", required=True, help="new folder for the report")
    verify.add_argument(
        "--in-place",
        action="store_true",
        help="take no sidecar in a folder tmp for a misplaced one",
    )

    sql = command(_sql, answers)
    sql.add_argument("statement")
    sql.add_argument("--bucket", required=True)
    sql.add_argument(
        "--skip-broken", action="store_true", help="pass over files that can't be read"
    )
    query = command(_query, answers)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--set",
        help="an argument of the query, such as output=DIR; lists as JSON",
        **assignments,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Bad arguments end it before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return 0
    try:
        args.settings = WardSettings(
            **{
                f.name: getattr(args, f.name)
                for f in fields(WardSettings)
                if f.name in args
            }
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("wardbeat").setLevel(logging.INFO)
    return args.run(build_session(args.master, dict(args.conf)), args) or 0
