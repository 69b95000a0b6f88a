"""Store the movie service's response log, partitioned by day, and export it to changesets."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.functions.dates import day_key, in_date_range
from cinelake.functions.payloads import (
    member,
    members,
    to_timestamped_json_line,
    with_payload,
)
from cinelake.functions.responses import fetch_date, succeeded
from cinelake.schemas import DATE, DOCUMENT_SCHEMA, LONG, TABLE_SCHEMAS, make_struct
from cinelake.sources.tables import (
    read_parquet,
    replace_files,
    replace_partitions,
    write_parquet,
)
from cinelake.storage import list_names, run_concurrently

LOG_SCHEMA = StructType([*TABLE_SCHEMAS["fetch_log"], *make_struct(day=DATE)])


def to_log_rows(responses: DataFrame) -> DataFrame:
    """Add the `day` partition column and set `content` to null for unsuccessful responses."""
    return responses.withColumns(
        {"content": F.when(succeeded(), F.col("content")), "day": fetch_date()}
    )


def append_to_log(responses: DataFrame, path: str, reset: bool = False) -> None:
    """Append all responses to the log, including failures. If `reset` is set, overwrite the log."""
    if reset:
        write_parquet(to_log_rows(responses), path, ["day"])
    else:
        to_log_rows(responses).hint("rebalance", "day").write.parquet(
            path, mode="append", partitionBy="day"
        )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the response log. Filtering on `day` enables partition pruning."""
    return read_parquet(spark, path, LOG_SCHEMA)


def filter_successful_responses(
    log: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return successful responses from `start` (inclusive) to `end` (exclusive), adding `day` if missing."""
    if "day" not in log.columns:
        log = log.withColumn("day", fetch_date())
    return log.filter(succeeded() & in_date_range(F.col("day"), start, end))


def last_success_day(log: DataFrame) -> date | None:
    """Return the date of the latest successful response."""
    return filter_successful_responses(log).agg(F.max("day")).first()[0]


def parse_payloads(log: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse and validate successful responses. Document fields are null unless `verdict` is 'ok'."""
    parse_status = (
        F.when(F.col("content").isNull(), "no_content")
        .when(F.col("payload").isNull(), "malformed")
        .when(member("id", LONG).isNull(), "no_id")
        .otherwise("ok")
    )
    return (
        with_payload(filter_successful_responses(log), "content")
        .withColumn("verdict", parse_status)
        .withColumn("payload", F.when(F.col("verdict") == "ok", F.col("payload")))
        .select("tmdb_id", "ts", "verdict", *members(schema))
    )


def split_exportable(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split successful responses into changeset (day, line) rows and rows whose body is not a JSON object."""
    parsed = with_payload(responses, "content")
    is_valid = F.col("payload").isNotNull()
    lines = parsed.filter(is_valid).select(
        "day", to_timestamped_json_line(F.col("content"), F.col("ts")).alias("line")
    )
    return lines, parsed.filter(~is_valid).select(*LOG_SCHEMA.names)


def export_changesets(
    log: DataFrame,
    folder: str,
    quarantine_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Export successful payloads in [start, end) as one changeset per fetch date.

    Every partition in the range is overwritten, even if it now has no rows; other partitions are
    unchanged. Missing bounds default to the log's date range. Successful responses without a JSON
    object go to `quarantine_dir`, also partitioned by day. Each task writes its own rows, which avoids
    a shuffle and lets high-volume days be written in parallel.
    """

    @cache
    def get_bounds() -> tuple[date, date]:
        lower, upper = (
            (start, end)
            if start and end
            else log.agg(F.min(fetch_date()), F.max(fetch_date()) + 1).first()
        )
        return start or lower or date.max, end or upper or date.min

    def overwrite_day_partitions(df: DataFrame, path: str, file_format: str) -> None:
        day_keys = [
            name.removeprefix("day=")
            for name in list_names(log.sparkSession, path)
            if name.startswith("day=")
        ]
        existing_days = {
            day
            for day in map(date.fromisoformat, day_keys)
            if get_bounds()[0] <= day < get_bounds()[1]
        }
        observation = Observation()
        replace_partitions(
            df.observe(observation, F.collect_set(day_key(F.col("day")))),
            path,
            file_format,
            ["day"],
        )
        (written_days,) = observation.get.values()
        for day in existing_days.difference(map(date.fromisoformat, written_days)):
            replace_files(df.drop("day").limit(0), f"{path}/day={day}", file_format)

    lines, invalid_responses = split_exportable(
        filter_successful_responses(log, start, end)
    )
    run_concurrently(
        log.sparkSession,
        lambda: overwrite_day_partitions(lines, folder, "text"),
        lambda: overwrite_day_partitions(invalid_responses, quarantine_dir, "parquet"),
    )
