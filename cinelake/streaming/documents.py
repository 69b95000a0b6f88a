"""Streaming jobs for movie service data: changesets, the response log and the change feed.

Late data is never dropped. The history this requires is kept either in tables partitioned by day, where
each batch reads only its matching partitions, or in streaming state that grows only with the time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.responses import (
    NOT_FOUND,
    fetch_date,
    has_status,
    is_terminal_status,
    succeeded,
)
from cinelake.plans.folders import DocumentFolder
from cinelake.plans.snapshot import merge_changes, normalize_imported_snapshot
from cinelake.schemas import BOOLEAN, DATE, INT, LONG, TEXT, TIME, make_struct
from cinelake.sources.change_feed import parse_pages
from cinelake.sources.changesets import parse_lines, stream_lines
from cinelake.sources.response_log import split_exportable, filter_successful_responses
from cinelake.storage import make_folder, materialize, run_concurrently
from cinelake.streaming.runner import (
    BatchTable,
    filter_matching_partitions,
    run_aggregate,
    run_available_now,
    write_batch,
)

ALERT_RATE_DENOMINATOR = 10
# A few partitions suffice: tasks pre-aggregate their responses, and there are only 96 windows per day.
WINDOW_STATE_PARTITIONS = 8


def apply_changesets(folder: DocumentFolder, **options: str | int) -> None:
    """Merge the changeset files that have arrived since the last run, committing after each batch.

    The stream is stateless because versioning in the snapshot already handles late and duplicate files.
    """
    make_folder(folder.spark, folder.changesets)
    run_available_now(
        stream_lines(folder.spark, folder.changesets, **options),
        f"{folder.root}/checkpoints/merge",
        lambda lines, _: merge_changes(
            folder.snapshot, parse_lines(lines, folder.document_schema())
        ),
    )
    normalize_imported_snapshot(folder.snapshot)


def export_responses(log: DataFrame, folder: DocumentFolder) -> None:
    """Append each new successful response in the `log` stream to its daily changeset exactly once."""
    key_schema = make_struct(tmdb_id=LONG, ts=TIME, digest=TEXT, day=DATE)
    exported_keys = BatchTable(
        folder.spark, f"{folder.root}/exported", key_schema, ["day"]
    )

    def export_batch(responses: DataFrame, batch_id: int) -> None:
        hashed = responses.withColumn(
            "digest", F.coalesce(F.sha2("content", 256), F.lit(""))
        )
        existing_keys = filter_matching_partitions(
            exported_keys.read(before=batch_id), responses, "day"
        )
        new_responses = materialize(
            hashed.distinct().join(existing_keys, key_schema.names, "anti"), "responses"
        )
        lines, rejected = split_exportable(new_responses)
        run_concurrently(
            folder.spark,
            lambda: write_batch(lines, folder.changesets, batch_id, ["day"], "text"),
            lambda: write_batch(rejected, folder.unusable_payloads, batch_id, ["day"]),
            lambda: exported_keys.write(new_responses, batch_id),
        )

    run_available_now(
        filter_successful_responses(log),
        f"{folder.root}/checkpoints/export",
        export_batch,
    )


class FetchHealth:
    """Crawl health metrics over a one-hour window that slides every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        schema = make_struct(
            window_start=TIME,
            n_requests=LONG,
            n_ok=LONG,
            n_missing=LONG,
            n_failed=LONG,
            alert=BOOLEAN,
        )
        self._updates = BatchTable(spark, f"{folder}/windows", schema)

    def run(self, log: DataFrame) -> None:
        """Aggregate the available responses in the `log` stream by window."""
        window_metrics = (
            log.groupBy(F.window("ts", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(succeeded()).alias("n_ok"),
                F.count_if(has_status(NOT_FOUND)).alias("n_missing"),
                F.count_if(~is_terminal_status()).alias("n_failed"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn(
                "alert",
                F.col("n_failed") * ALERT_RATE_DENOMINATOR > F.col("n_requests"),
            )
        )
        run_aggregate(
            window_metrics,
            self._checkpoint,
            self._updates.write,
            WINDOW_STATE_PARTITIONS,
        )

    def read(self) -> DataFrame:
        """Return the latest metrics for each window, with `alert` set if the failure rate exceeds 10%."""
        return self._updates.latest(["window_start"])


class ChangeMatches:
    """Match change feed entries to fetch responses from the same or the following day.

    A stream-stream join would need unbounded state for both inputs. Instead, changes and responses
    are aggregated on a shared (day, id) key into partial results that can be merged in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        schema = make_struct(
            feed_day=DATE,
            id=LONG,
            announced=BOOLEAN,
            answer=make_struct(ts=TIME, http_status=INT),
        )
        self._sightings = BatchTable(spark, f"{folder}/sightings", schema, ["feed_day"])

    def run(self, pages: DataFrame, log: DataFrame) -> None:
        """Process the available data in the `pages` and `log` streams."""
        changes = parse_pages(pages).select(
            "feed_day", F.explode("ids").alias("id"), F.lit(True).alias("announced")
        )
        responses = log.filter(is_terminal_status()).select(
            F.explode(F.array(fetch_date(), F.date_sub(fetch_date(), 1))).alias(
                "feed_day"
            ),
            F.col("tmdb_id").alias("id"),
            F.struct("ts", "http_status").alias("answer"),
        )
        run_available_now(
            changes.unionByName(responses, allowMissingColumns=True),
            self._checkpoint,
            lambda events, batch_id: self._sightings.write(
                self._combine(events), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return each (day, id) in the change feed with its earliest terminal response, if any."""
        changes = self._combine(self._sightings.read()).filter("announced")
        return changes.select(
            "feed_day",
            "id",
            F.col("answer.ts").alias("answered_at"),
            "answer.http_status",
        )

    @staticmethod
    def _combine(events: DataFrame) -> DataFrame:
        return events.groupBy("feed_day", "id").agg(
            F.bool_or("announced").alias("announced"), F.min("answer").alias("answer")
        )
