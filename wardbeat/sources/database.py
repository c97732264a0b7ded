"""The relational alert table, backed by a JDBC database or the Spark catalog."""

import logging
import secrets
from bisect import bisect
from collections.abc import Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import Protocol
from uuid import NAMESPACE_URL, uuid4, uuid5

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardbeat import storage
from wardbeat.functions.times import DAY_MS
from wardbeat.operators.alert_messages import ALERT_ROW_SCHEMA
from wardbeat.schemas import ALERT_TOPIC, POSITION_COLUMNS
from wardbeat.session import is_local
from wardbeat.sources.batch_tables import BatchTable, day_bucket

log = logging.getLogger(__name__)

URL_SETTING = "spark.wardbeat.jdbc.url"
LOGIN_SETTINGS = {
    "user": "spark.wardbeat.jdbc.user",
    "password": "spark.wardbeat.jdbc.password",
}

TimeRange = tuple[int, int]

_MAX_TIME_RANGES = 64
_INSERT_ATTEMPTS = 3

# start_ms is the leading column so that the index also supports range scans and suits a time-partitioned table.
_UNIQUE_COLUMNS = ("start_ms", *POSITION_COLUMNS)

# An embedded database never outlives this process, so a per-process password is sufficient.
_EMBEDDED_LOGIN = {"user": "wardbeat", "password": secrets.token_hex()}


class AlertTable(Protocol):
    """A table with one `ALERT_ROW_SCHEMA` row per alert message."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create_if_missing(self) -> None:
        """Create the table if it does not exist."""

    def delete(self, alerts: DataFrame) -> None:
        """Atomically delete only the given alerts."""

    def insert_new(self, alerts: DataFrame) -> None:
        """Insert alerts, skipping messages that are already in the table."""

    def read(self) -> DataFrame:
        """Read the full table."""


def _get_time_ranges(alerts: DataFrame) -> list[TimeRange]:
    """Return the start_ms ranges that could contain duplicates of the given alerts.

    There is one range per day bucket, so an alert from a clock reset to 1970 doesn't force a full table scan.
    """
    bounds_df = alerts.groupBy(day_bucket("start_ms") % _MAX_TIME_RANGES).agg(
        F.min("start_ms"), F.max("start_ms")
    )
    return [(min_ms, max_ms) for _, min_ms, max_ms in bounds_df.collect()]


@dataclass(frozen=True)
class AlertDatabase:
    """A JDBC-backed `AlertTable`. `properties` holds connection properties such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = ALERT_TOPIC
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def exists(self) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            return (
                connection.getMetaData()
                .getTables(None, None, self._stored_name(connection), None)
                .next()
            )

    def create_if_missing(self) -> None:
        """Create the table with the database's native types, and a unique index that rejects duplicate messages."""
        self._create(storage.empty_table(self.spark, ALERT_ROW_SCHEMA))
        with self._connection() as connection:
            if (
                not connection.getMetaData()
                .getIndexInfo(None, None, self._stored_name(connection), True, True)
                .next()
            ):
                self._create_index(connection, "UNIQUE INDEX")

    def delete(self, alerts: DataFrame) -> None:
        """Delete only the given alerts in one statement, after the executors write their keys to a staging table."""
        ranges = _get_time_ranges(alerts)
        if not ranges:
            return
        staging = replace(self, table=f"wardbeat_{uuid4().hex}")
        with self._connection() as connection:
            columns = [
                _quote_identifier(connection, column) for column in _UNIQUE_COLUMNS
            ]
            in_range = f"{columns[0]} BETWEEN {min(low for low, _ in ranges)} AND {max(high for _, high in ranges)}"
            keys_match = " AND ".join(
                f"{staging.table}.{column} = {self.table}.{column}"
                for column in columns
            )
            try:
                staging._create(alerts.select(*_UNIQUE_COLUMNS))
                staging._create_index(connection, "INDEX")
                connection.createStatement().executeUpdate(
                    f"DELETE FROM {self.table} WHERE {in_range} AND EXISTS (SELECT 1 FROM {staging.table} WHERE {keys_match})"
                )
            finally:
                if staging.exists():
                    connection.createStatement().executeUpdate(
                        f"DROP TABLE {staging.table}"
                    )

    def insert_new(self, alerts: DataFrame) -> None:
        """Insert alerts, skipping messages that are already in the table.

        If an executor is lost after committing its rows, the retried task violates the unique index. The next
        insert attempt then recomputes which alerts are still missing.
        """
        ranges = _get_time_ranges(alerts)
        if not ranges:
            return
        for attempt in range(1, _INSERT_ATTEMPTS + 1):
            new_alerts = alerts.join(
                self._read_between(ranges), list(POSITION_COLUMNS), "left_anti"
            )
            writer = new_alerts.write.format("jdbc").options(
                **self._options, numPartitions=self.connections
            )
            try:
                writer.mode("append").save()
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _INSERT_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to insert into %s failed; inserting what is still missing",
                    attempt,
                    self.table,
                )

    def read(self) -> DataFrame:
        """Read the full table in parallel, in JDBC partitions of roughly equal row count split on day boundaries."""
        with self._connection() as connection:
            start_col = _quote_identifier(connection, "start_ms")
            subquery = f"(SELECT {start_col} AS start_at, FLOOR({start_col} / {DAY_MS}) AS day_no FROM {self.table}) by_day"
            day_stats = _numbers(
                connection,
                f"SELECT MIN(start_at), COUNT(*) FROM {subquery} GROUP BY day_no ORDER BY 1",
            )
        running_totals = list(accumulate(count for _, count in day_stats))
        row_offsets = [
            running_totals[-1] * i // self.connections
            for i in range(1, self.connections)
            if day_stats
        ]
        bounds = sorted(
            {day_stats[bisect(running_totals, offset)][0] for offset in row_offsets}
        ) or [0]
        inner_predicates = [
            f"{start_col} >= {low} AND {start_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{start_col} < {bounds[0]} OR {start_col} IS NULL",
            *inner_predicates,
            f"{start_col} >= {bounds[-1]}",
        ]
        df = self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._transfer
        )
        return df.withMetadata("topic", {})

    def _connection(self) -> AbstractContextManager[JavaObject]:
        return closing(_connect(self.spark, self.url, self.properties))

    def _stored_name(self, connection: JavaObject) -> str:
        return (
            self.table.upper()
            if connection.getMetaData().storesUpperCaseIdentifiers()
            else self.table
        )

    def _create(self, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(
            **self._options, numPartitions=self.connections
        )
        writer.option("createTableColumnTypes", "topic VARCHAR(249)").mode(
            "ignore"
        ).save()

    def _create_index(self, connection: JavaObject, index_type: str) -> None:
        columns = ", ".join(
            _quote_identifier(connection, column) for column in _UNIQUE_COLUMNS
        )
        connection.createStatement().executeUpdate(
            f"CREATE {index_type} {self.table}_message ON {self.table} ({columns})"
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table, **self._transfer}

    @property
    def _transfer(self) -> dict[str, str]:
        # Without a fetch size, the PostgreSQL driver buffers the entire result set in memory.
        return {"fetchsize": "10000", **self.properties}

    def _read_between(self, ranges: list[TimeRange]) -> DataFrame:
        """Read the rows in the given time ranges. A row is returned once for each range it matches."""
        with self._connection() as connection:
            start_col = _quote_identifier(connection, "start_ms")
            [(min_ms, max_ms)] = _numbers(
                connection,
                f"SELECT MIN({start_col}), MAX({start_col}) FROM {self.table}",
            )
        predicates = [
            f"{start_col} BETWEEN {low} AND {high}"
            for low, high in ranges
            if low <= max_ms and high >= min_ms
        ]
        if not predicates:
            return storage.empty_table(self.spark, ALERT_ROW_SCHEMA)
        df = self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._transfer
        )
        return df.coalesce(self.connections)


class CatalogAlertTable:
    """An `AlertTable` backed by an external Parquet table in the Spark catalog, for deployments without a database."""

    def __init__(
        self, spark: SparkSession, folder: str, table: str = ALERT_TOPIC
    ) -> None:
        self.spark = spark
        self._folder = storage.qualify_path(spark, folder)
        self._first_location = f"{self._folder}/{table}"
        self._rewrites = BatchTable(
            spark,
            f"{self._folder}/{table}_rewrites",
            ALERT_ROW_SCHEMA,
            keeps_empty=True,
        )
        self._namespace = f"wardbeat_{uuid5(NAMESPACE_URL, self._folder).hex}"
        self.name = f"{self._namespace}.{table}"

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return storage.exists(self.spark, self._location())

    def create_if_missing(self) -> None:
        """Register the table in a namespace unique to its directory, picking up any data from earlier runs."""
        storage.make_folder(self.spark, self._location())
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self._namespace, self._folder],
        )
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({ALERT_ROW_SCHEMA}) USING parquet LOCATION ?"
        self.spark.sql(statement, [self.name, self._location()])

    def insert_new(self, alerts: DataFrame) -> None:
        """Insert alerts, skipping messages that are already in the table."""
        in_ranges = reduce(
            or_,
            [col("start_ms").between(*bounds) for bounds in _get_time_ranges(alerts)],
            lit(False),
        )
        existing = self._fresh(alerts.sparkSession).where(in_ranges)
        alerts.join(existing, list(POSITION_COLUMNS), "left_anti").select(
            *existing.columns
        ).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._fresh(self.spark)

    def delete(self, alerts: DataFrame) -> None:
        """Rewrite the remaining rows and update the table location. The sink must not run concurrently."""
        self._rewrites.write(
            self.read().join(alerts, list(POSITION_COLUMNS), "left_anti"),
            self._rewrites.next_batch_id(),
        )
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.name, self._location()]
        )

    def _location(self) -> str:
        num_rewrites = self._rewrites.next_batch_id()
        return (
            self._rewrites.batch_path(num_rewrites - 1)
            if num_rewrites
            else self._first_location
        )

    def _fresh(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table. Streams insert through their own session, and each session caches file listings."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


def _quote_identifier(connection: JavaObject, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    return java.sql.DriverManager.getConnection(url, java_properties)


def _numbers(connection: JavaObject, query: str) -> list[tuple[int, int]]:
    """Fetch a small result set with two integer columns. Nulls are returned as 0."""
    with closing(connection.createStatement().executeQuery(query)) as result_set:
        return [
            (result_set.getLong(1), result_set.getLong(2))
            for _ in iter(result_set.next, False)
        ]


def _get_credentials(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, conf_key in LOGIN_SETTINGS.items()
        if (value := spark.conf.get(conf_key, None))
    }


def get_persistent_alert_table(
    spark: SparkSession, output_dir: str, table: str = ALERT_TOPIC
) -> AlertTable:
    """Return the JDBC table configured by `spark.wardbeat.jdbc.*`, or else a catalog table under `output_dir`."""
    if url := spark.conf.get(URL_SETTING, None):
        return AlertDatabase(spark, url, table, _get_credentials(spark))
    return CatalogAlertTable(spark, f"{output_dir}/tables", table)


def open_trial_alert_table(
    spark: SparkSession, output_dir: str, keep_db: bool
) -> AbstractContextManager[AlertTable]:
    """Open the alert table from `get_persistent_alert_table`, or an embedded one for local runs.

    A local session with no configured database uses an embedded database to exercise the JDBC path. With `keep_db`,
    it is retained for later runs on the same `output_dir` until the process exits.
    """
    if is_local(spark) and not spark.conf.get(URL_SETTING, None):
        return embedded_database(
            spark, storage.qualify_path(spark, output_dir) if keep_db else None
        )
    return nullcontext(get_persistent_alert_table(spark, output_dir))


def _close_embedded_database(database: AlertDatabase, action: str) -> None:
    """Shut down or drop the database. Derby raises an exception even when 'shutdown' or 'drop' succeeds."""
    with suppress(Py4JJavaError, PySparkException):
        _connect(database.spark, database.url, {**database.properties, action: "true"})


@contextmanager
def embedded_database(
    spark: SparkSession, name: str | None = None
) -> Iterator[AlertDatabase]:
    """Yield an in-memory Derby database that requires authentication. Executors in other processes can't access it.

    A named database can be reopened with the same `name`; an unnamed one is dropped when the `with` block exits.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid5(NAMESPACE_URL, name) if name else uuid4()}"
    credentials = _EMBEDDED_LOGIN | _get_credentials(spark)
    database = AlertDatabase(spark, url, properties=credentials)
    with closing(_connect(spark, url, {**credentials, "create": "true"})) as connection:
        if connection.getWarnings() is None:
            # The database is new. Creating the first user enables authentication after a restart.
            statement = connection.prepareCall(
                "CALL SYSCS_UTIL.SYSCS_CREATE_USER(?, ?)"
            )
            statement.setString(1, credentials["user"])
            statement.setString(2, credentials["password"])
            statement.execute()
            _close_embedded_database(database, "shutdown")
    try:
        yield database
    finally:
        if not name:
            _close_embedded_database(database, "drop")
