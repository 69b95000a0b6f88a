"""Read and write the response log in a relational database over JDBC.

Timestamps are transferred as strings because JDBC would otherwise shift them by each JVM's time zone.
PostgreSQL accepts these strings on insert when the connection sets `stringtype=unspecified`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import storage
from cinelake.functions.responses import OK
from cinelake.sources.response_log import export_changesets, to_log_rows

URL_CONFIG_KEY = "spark.cinelake.jdbc.url"
MAX_LOAD_ATTEMPTS = 3

_COLUMNS = '"tmdb_id", "http_status", "ts", "content"'
_SUCCESS_PREDICATE = f'"http_status" = {OK}'
_VARCHAR_TYPE = "VARCHAR(32)"


@dataclass(frozen=True)
class LogDatabase:
    """A log table (tmdb_id, http_status, ts, content) accessible from all executors."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def new_table(cls, url: str) -> LogDatabase:
        """Return an instance with a unique table name, so existing tables are not affected."""
        return cls(url, f"fetch_log_{uuid4().hex[:12]}")

    def load(self, responses: DataFrame) -> None:
        """Overwrite the table with `responses`, creating it if necessary.

        Each task inserts in a single transaction. If an executor is lost just after committing, the
        retried task inserts duplicates, so the row count is verified and the load is retried on a mismatch.
        """
        expected_count = responses.count()
        df = responses.select(
            "tmdb_id", "http_status", F.col("ts").cast("string"), "content"
        )
        options = {
            "createTableColumnTypes": "ts TIMESTAMP_NTZ",
            "numPartitions": self.connections,
            "truncate": True,
        }
        for _ in range(MAX_LOAD_ATTEMPTS):
            df.write.options(**options).jdbc(
                self.url, self.table, "overwrite", dict(self.properties)
            )
            if self.count(responses.sparkSession) == expected_count:
                return
        raise OSError(
            f"{self.table} does not hold the {expected_count} rows that were loaded into it"
        )

    def append(self, responses: DataFrame, reset: bool = False) -> None:
        """Append all responses, keeping the body only for successful ones. If `reset` is set, overwrite the log.

        Rows are loaded into a staging table and then copied with a single INSERT, so the append
        is atomic and each row is inserted exactly once.
        """
        if reset:
            self.load(to_log_rows(responses))
            return
        staging = replace(self, table=f"{self.table}_{uuid4().hex[:12]}")
        staging.load(to_log_rows(responses))
        try:
            insert_sql = f"INSERT INTO {self.table} ({_COLUMNS}) SELECT {_COLUMNS} FROM {staging.table}"
            self._execute(responses.sparkSession, insert_sql)
        finally:
            self._execute(responses.sparkSession, f"DROP TABLE {staging.table}")

    def count(self, spark: SparkSession) -> int:
        """Return the row count, computed in the database."""
        return self._select(
            spark, f"SELECT COUNT(*) AS n_rows FROM {self.table}"
        ).first()[0]

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        """Return (day, n_rows) for each day with responses, aggregated in the database."""
        counts = self._count_by_time(spark, len("yyyy-MM-dd"), "1 = 1")
        return counts.select(F.col("time").cast("date").alias("day"), "n_rows")

    def success_days(self, spark: SparkSession) -> tuple[date, date] | None:
        """Return the [start, end) date range of successful responses, or None if there are none."""
        bounds_sql = f'CAST(MIN("ts") AS {_VARCHAR_TYPE}) AS "earliest", CAST(MAX("ts") AS {_VARCHAR_TYPE}) AS "latest"'
        bounds = self._select(
            spark, f"SELECT {bounds_sql} FROM {self.table} WHERE {_SUCCESS_PREDICATE}"
        )
        start, end = bounds.select(
            F.col("earliest").cast("date"), F.col("latest").cast("date") + 1
        ).first()
        return (start, end) if start else None

    def read_successes(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """Read successful responses from `start` (inclusive) to `end` (exclusive).

        Both filters are pushed down to the database. Partition boundaries are derived from per-second
        row counts, so reads stay balanced across connections even when traffic is bursty.
        """
        start_ts = f"{start} 00:00:00"
        end_ts = f"{end} 00:00:00"
        counts = self._count_by_time(
            spark,
            len(start_ts),
            f"{_SUCCESS_PREDICATE} AND {_time_range_predicate(start_ts, end_ts)}",
        )
        row_offset = F.sum("n_rows").over(Window.orderBy("time")) - F.col("n_rows")
        partition_id = F.floor(
            row_offset * self.connections / F.sum("n_rows").over(Window.partitionBy())
        )
        boundaries = (
            counts.withColumn("share", partition_id)
            .filter("share > 0")
            .groupBy("share")
            .agg(F.min("time"))
            .collect()
        )
        predicates = [
            _time_range_predicate(lower, upper)
            for lower, upper in pairwise(
                [start_ts, *sorted(ts for _, ts in boundaries), end_ts]
            )
        ]
        query = f'SELECT {_COLUMNS}, CAST("ts" AS {_VARCHAR_TYPE}) AS "ts_text" FROM {self.table} WHERE {_SUCCESS_PREDICATE}'
        df = self._select(spark, query, predicates)
        return df.select(
            "tmdb_id",
            "http_status",
            F.col("ts_text").cast("timestamp_ntz").alias("ts"),
            "content",
        )

    def export(
        self,
        spark: SparkSession,
        folder: str,
        quarantine_dir: str,
        start: date | None = None,
        end: date | None = None,
    ) -> list[date]:
        """Overwrite the changesets in [start, end) and return their dates. Bounds default to `success_days`."""
        date_range = (start, end) if start and end else self.success_days(spark)
        if date_range is None:
            return []
        start, end = start or date_range[0], end or date_range[1]
        with storage.working_tables():
            responses = storage.materialize(
                self.read_successes(spark, start, end), "responses"
            )
            export_changesets(responses, folder, quarantine_dir, start, end)
        return [start + timedelta(days=n) for n in range((end - start).days)]

    def _count_by_time(
        self, spark: SparkSession, length: int, condition: str
    ) -> DataFrame:
        """Return (time, n_rows) grouped by the first `length` characters of the timestamp."""
        subquery = f'SELECT SUBSTR(CAST("ts" AS {_VARCHAR_TYPE}), 1, {length}) AS "time" FROM {self.table} WHERE {condition}'
        counts = self._select(
            spark,
            f'SELECT "time", COUNT(*) AS "n_rows" FROM ({subquery}) times GROUP BY "time"',
        )
        return counts.withColumn("n_rows", F.col("n_rows").cast("long"))

    def _select(
        self, spark: SparkSession, sql: str, predicates: list[str] | None = None
    ) -> DataFrame:
        reader = spark.read.option("fetchsize", 1000)
        return reader.jdbc(
            self.url,
            f"({sql}) selected",
            predicates=predicates,
            properties=dict(self.properties),
        )

    def _execute(self, spark: SparkSession, sql: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(sql)
        finally:
            connection.close()


def _time_range_predicate(start_ts: str, end_ts: str) -> str:
    return f"\"ts\" >= '{start_ts}' AND \"ts\" < '{end_ts}'"


def database_url(spark: SparkSession) -> str:
    """The database that the session names in spark.cinelake.jdbc.url.

    A single-process session that names none gets a new embedded Derby database in a local working
    folder. That opens no port, and no other process can see it.
    """
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if url:
        return url
    if not storage.is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    folder = storage.local_scratch_folder(spark, "database")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/log;create=true"
