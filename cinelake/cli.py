"""Command-line interface with one subcommand per job. Exits with status 1 on a failed check or missing input."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.catalog import discover_queries
from cinelake.plans import builds, landing, snapshot, star
from cinelake.plans.folders import DocumentFolder
from cinelake.quality import checks, crawl
from cinelake.schemas import RESULT_SCHEMAS, TABLE_SCHEMAS
from cinelake.session import create_session
from cinelake.sources import change_feed, id_lists, response_log
from cinelake.sources.jdbc import LogDatabase
from cinelake.sources.tables import read_table, read_tables, write_parquet
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming import documents as document_streams
from cinelake.streaming import ratings as rating_streams
from cinelake.streaming.runner import stream_table

# A command that runs checks returns their failure messages.
Command = Callable[[SparkSession, Namespace], Sequence[str] | None]

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "delivery": {"help": "folder of the rating site's CSV files"},
    "part": {"choices": landing.MERGEABLE_TABLES, "help": "the delivered table"},
    "deliveries": {
        "nargs": "+",
        "help": "folders of the rating site's CSV files, the earliest first",
    },
    "catalog": {"help": "the rating site's catalogue as headed CSV"},
    "zone": {
        "default": "UTC",
        "help": "the time zone of the time dimension, such as Europe/Oslo",
    },
    "raw": {"help": "folder of the typed input tables"},
    "documents": {"help": "folder of the changesets and the snapshot"},
    "results": {"help": "folder of the published results"},
    "output": {"help": "folder to write to"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "export": {"help": "the service's gzipped id export"},
    "responses": {"help": "Parquet files of (tmdb_id, http_status, ts, content)"},
    "pages": {"help": "Parquet files of (walk_id, feed_day, page, http_status, body)"},
    "parquet": {"help": "an existing Parquet table"},
    "log": {"help": "folder of the response log"},
    "url": {"help": "JDBC URL of a database that all executors can reach"},
    "table": {"help": "name of the log's table in the database"},
    "prefix": {"help": "merge the changesets whose day starts with this; '' for all"},
    "fields": {
        "help": "further members of the payloads that get typed columns from now on, such as 'runtime int'"
    },
    "day": {**_DATE_OPTION, "help": "the day to process"},
    "first": {**_DATE_OPTION, "help": "the first day"},
    "last": {**_DATE_OPTION, "help": "the last day, included"},
    "start": {**_DATE_OPTION, "help": "the first day"},
    "end": {**_DATE_OPTION, "help": "the day after the last"},
    "reset": {"action": "store_true", "help": "start the log afresh"},
    "tables": {
        "nargs": "+",
        "choices": list(RESULT_SCHEMAS),
        "default": list(RESULT_SCHEMAS),
        "help": "the results to use",
    },
    "expect": {
        "nargs": 3,
        "action": "append",
        "metavar": ("MOVIEID", "SOURCE_TITLE", "RESULT_TITLE"),
        "help": "a movie whose titles must be exactly these; may be repeated",
    },
    "sql": {"help": "Spark SQL text"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_COMMANDS: dict[Command, tuple[Sequence[str], Sequence[str]]] = {}


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given options."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = (required, optional)
        return handler

    return register


@command("delivery", "raw")
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest a CSV delivery, overwriting the typed tables in the raw zone."""
    for table, counts in landing.ingest_delivery(
        spark, args.delivery, args.raw
    ).items():
        print(
            f"{table}: {counts.accepted} accepted, {counts.rejected} rejected, {counts.skipped} skipped"
        )


@command("delivery", "part", "output", optional=["parquet"])
def merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Upsert one table of a delivery into a versioned table, initialized from --parquet if it is new."""
    table = VersionedTable(spark, args.output)
    if args.parquet and table.latest() is None:
        table.adopt(args.parquet)
    commit = landing.upsert_delivery_table(table, args.delivery, args.part)
    print(f"committed version {commit.number}; {commit.n_rejected} rows quarantined")


@command("export", "output")
def fetch_list(spark: SparkSession, args: Namespace) -> None:
    """Build the list of ids to fetch from the service's id export."""
    print(
        f"{landing.prepare_fetch_list(spark, args.export, args.output).count()} ids to fetch"
    )


@command("pages", "output", optional=["day"])
def changed_ids(spark: SparkSession, args: Namespace) -> None:
    """Build daily lists of ids to fetch from change feed pages."""
    pages = spark.read.schema(TABLE_SCHEMAS["change_pages"]).parquet(args.pages)
    print(
        f"{change_feed.write_changed_ids(pages, args.output, args.day).count()} ids to fetch"
    )


@command("raw", "output")
def refetch_list(spark: SparkSession, args: Namespace) -> None:
    """List the ids that a restarted crawl must fetch."""
    tables = read_tables(
        spark, args.raw, "id_export", "movie_docs", "doc_changes", "fetch_log"
    )
    id_lists.write_id_list(crawl.refetch_list(*tables), args.output)


@command("export", "responses", "log", "documents")
def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Initialize the log with the responses for the exported ids, and export it as changesets."""
    responses = spark.read.schema(TABLE_SCHEMAS["fetch_log"]).parquet(args.responses)
    summary = landing.initial_document_load(
        responses, args.export, args.log, DocumentFolder(spark, args.documents)
    )
    summary.orderBy("day").show(truncate=False)


@command("responses", "log", optional=["reset"])
def append_log(spark: SparkSession, args: Namespace) -> None:
    """Append responses to the log."""
    response_log.append_to_log(
        spark.read.schema(TABLE_SCHEMAS["fetch_log"]).parquet(args.responses),
        args.log,
        args.reset,
    )


@command("log", "documents", optional=["start", "end"])
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the log as changesets, optionally limited to a date range."""
    folder = DocumentFolder(spark, args.documents)
    log = response_log.read_log(spark, args.log)
    response_log.export_changesets(
        log, folder.changesets, folder.unusable_payloads, args.start, args.end
    )


@command("responses", "url", "table", optional=["reset"])
def append_database(spark: SparkSession, args: Namespace) -> None:
    """Append responses to a JDBC log table. --reset also creates the table."""
    responses = spark.read.schema(TABLE_SCHEMAS["fetch_log"]).parquet(args.responses)
    LogDatabase(args.url, args.table).append(responses, args.reset)


@command("url", "table", "documents", optional=["start", "end"])
def export_database(spark: SparkSession, args: Namespace) -> None:
    """Export a JDBC log table as changesets, optionally limited to a date range."""
    folder = DocumentFolder(spark, args.documents)
    LogDatabase(args.url, args.table).export(
        spark, folder.changesets, folder.unusable_payloads, args.start, args.end
    )


@command("parquet", "documents")
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Register an existing Parquet table of documents as the snapshot, without copying it."""
    DocumentFolder(spark, args.documents).snapshot.adopt(args.parquet)


@command("documents", optional=["prefix", "fields"])
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge changesets into the snapshot, initialize it from them, or leave it unchanged."""
    extra_fields = StructType.fromDDL(args.fields) if args.fields else StructType()
    print(
        snapshot.refresh_snapshot(
            DocumentFolder(spark, args.documents, extra_fields), args.prefix
        )
    )


@command("documents", "first", "last")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the snapshot one day at a time, resuming from the first incomplete day."""
    folder = DocumentFolder(spark, args.documents)
    for day in snapshot.backfill(
        folder.snapshot, folder.read_changes(), args.first, args.last
    ):
        print(f"merged {day}")


@command("documents", "raw", "results", optional=["expect", "zone"])
def full_build(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Merge all changesets, then rebuild and validate the four result tables."""
    folder = DocumentFolder(spark, args.documents)
    return _get_failures(
        builds.full_build(folder, args.raw, args.results, _known(args), args.zone)
    )


@command("deliveries", "documents", "raw", "results", optional=["expect", "zone"])
def rebuild(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Merge CSV deliveries into the raw zone, then rebuild and validate the star schema."""
    folder = DocumentFolder(spark, args.documents)
    expected = _known(args)
    return _get_failures(
        builds.rebuild_after_deliveries(
            args.deliveries, folder, args.raw, args.results, expected, args.zone
        )
    )


@command("day", "log", "documents", "raw", "results", optional=["expect"])
def daily_update(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Export and merge one day's changes, then rebuild and validate the result tables with document data."""
    folder = DocumentFolder(spark, args.documents)
    log = response_log.read_log(spark, args.log)
    return _get_failures(
        builds.daily_update(folder, log, args.day, args.raw, args.results, _known(args))
    )


@command("results", optional=["tables"])
def check_not_empty(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Fail if a published result table is missing or empty."""
    return checks.find_empty_results(spark, args.results, args.tables)


@command("raw", "results", "expect")
def check_titles(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Fail if an expected movie is missing or its title does not match."""
    return checks.find_title_mismatches(spark, args.raw, args.results, _known(args))


@command("results", "catalog", optional=["expect"])
def check_csv(spark: SparkSession, args: Namespace) -> Sequence[str]:
    """Fail if a CSV result is missing or empty, or an expected movie's title does not match."""
    report = checks.build_csv_check_report(
        spark, args.results, args.catalog, _known(args)
    ).collect()
    return [
        f"{row.check_name} of {row.subject}, with {row.n_rows} rows"
        for row in sorted(report)
        if not row.passed
    ]


@command("results", "output", optional=["tables"])
def publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Export published result tables as CSV with a header row."""
    star.publish_csv(
        spark,
        {name: star.read_result(spark, args.results, name) for name in args.tables},
        args.output,
    )


@command("results", "sql", optional=["output"])
def ask(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the published result tables."""
    _write_or_show(star.ask(spark, args.results, args.sql), args.output)


@command("name", "raw", optional=["output"])
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.raw), args.output)


@command("documents")
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the changeset files that arrived since the last run."""
    document_streams.apply_changesets(DocumentFolder(spark, args.documents))


@command("inbox", "documents")
def stream_export(spark: SparkSession, args: Namespace) -> None:
    """Export the responses that arrived since the last run."""
    log = stream_table(spark, args.inbox, "fetch_log")
    document_streams.export_responses(log, DocumentFolder(spark, args.documents))


@command("inbox", "pages", "output")
def stream_crawl(spark: SparkSession, args: Namespace) -> None:
    """Update the crawl monitors with new responses and change feed pages, and show the latest alerts."""
    log = stream_table(spark, args.inbox, "fetch_log")
    pages = stream_table(spark, args.pages, "change_pages")
    document_streams.ChangeMatches(spark, f"{args.output}/matches").run(pages, log)
    health = document_streams.FetchHealth(spark, f"{args.output}/health")
    health.run(log)
    health.read().filter("alert").orderBy("window_start", ascending=False).show()


@command("inbox", "raw", "output")
def stream_ratings(spark: SparkSession, args: Namespace) -> None:
    """Add the ratings that arrived since the last run to the rating tables, live scores and weekly metrics."""
    new_ratings = stream_table(spark, args.inbox, "ratings")
    catalog = read_table(spark, args.raw, "movie_catalog")
    rating_streams.RatingStar(spark, f"{args.output}/star").run(new_ratings)
    rating_streams.MovieScores(spark, f"{args.output}/scores").run(new_ratings)
    rating_streams.GenreWeeks(spark, f"{args.output}/weeks").run(new_ratings, catalog)


def _known(args: Namespace) -> list[checks.KnownMovie]:
    return [
        checks.KnownMovie(int(movieid), source, result)
        for movieid, source, result in args.expect or ()
    ]


def _get_failures(report: builds.BuildReport) -> Sequence[str]:
    for name, n_rows in report.n_rows.items():
        print(f"{name}: {n_rows} rows")
    return report.failures


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        print(f"{write_parquet(df, output_path)} rows written")
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinelake", description="Build and analyse the movie data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        failures = (
            args.run(SparkSession.getActiveSession() or create_session(), args) or []
        )
    except (FileNotFoundError, FileExistsError) as error:
        failures = [str(error)]
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        failures = [error.getMessage()]
    for failure in failures:
        print(f"FAILED: {failure}", file=sys.stderr)
    return 1 if failures else 0
