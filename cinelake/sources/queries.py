"""Queries that run each reader and writer on a directory of input tables and read back the written output."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import epoch_year
from cinelake.functions.documents import flatten_document, keyword_text, list_lengths
from cinelake.functions.payloads import payload_fields, with_payload
from cinelake.operators.merge import drop_null_keys
from cinelake.plans.changes import get_change_date_range
from cinelake.schemas import SCALAR_FIELDS
from cinelake.sources import change_feed, changesets, delivery, id_lists, response_log
from cinelake.sources.jdbc import LogDatabase, database_url
from cinelake.sources.tables import read_table, replace_table
from cinelake.storage import scratch_folder
from cinelake.workspace import create_snapshot_folder


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the delivered ratings, movies and links from CSV with headers and quoted fields."""
    tables = _read_delivered_tables(spark, data_dir, "ratings", "movies", "links")
    tagged_dfs = (
        df.select(F.lit(table).alias("table_name"), "*") for table, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def scan_csv_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered ratings CSV files into a single DataFrame."""
    return _read_delivered_tables(spark, data_dir, "ratings")["ratings"]


def _read_delivered_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    folder = scratch_folder(spark, "delivery")
    lines = read_table(spark, data_dir, "csv_lines").filter(
        delivery.table_name_from_path().isin(*tables)
    )
    delivery.write_delivery(lines, folder)
    return {
        table: delivery.accepted_rows(
            delivery.read_delivered_table(spark, folder, table)
        )
        for table in tables
    }


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id of every request to headerless CSV and read it back by column position."""
    path = f"{scratch_folder(spark, 'ids')}/list"
    id_lists.write_id_list(
        read_table(spark, data_dir, "fetch_log").withColumnRenamed("tmdb_id", "id"),
        path,
    )
    return id_lists.read_id_list(spark, path)


def sink_id_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct exported ids as a fetch list, one per line."""
    path = f"{scratch_folder(spark, 'ids')}/list"
    id_lists.write_id_list(
        id_lists.distinct_ids(read_table(spark, data_dir, "id_export")), path
    )
    return id_lists.read_id_list(spark, path)


def scan_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id from each line of the service's gzipped export."""
    path = f"{scratch_folder(spark, 'ids')}/export"
    id_lists.write_id_export(read_table(spark, data_dir, "id_export"), path)
    return id_lists.read_id_export(spark, path)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the snapshot, including the sizes of its nested arrays."""
    return read_table(spark, data_dir, "movie_docs").select(flatten_document())


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet table with the movie links."""
    return replace_table(
        read_table(spark, data_dir, "movie_links"),
        f"{scratch_folder(spark, 'table')}/links",
    )


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet table with the user tags, partitioned by year."""
    tags = read_table(spark, data_dir, "user_tags").withColumn(
        "year", epoch_year(F.col("timestamp"))
    )
    return replace_table(tags, f"{scratch_folder(spark, 'table')}/tags", ["year"])


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot, drop null ids and duplicate rows, and commit the result to the same table."""
    table = create_snapshot_folder(spark, data_dir).snapshot
    parent_version = table.latest()
    table.commit(drop_null_keys(table.read(parent_version)).distinct(), parent_version)
    return table.read().select(flatten_document())


def scan_json_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily changesets as JSON Lines and read back the latest month."""
    documents = _read_latest_changesets(spark, data_dir, "%Y-%m")
    return documents.select(
        "file_day", *flatten_document(), keyword_text().alias("keyword_text")
    )


def select_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily changesets as JSON Lines and read back the latest day with its version columns."""
    return _read_latest_changesets(spark, data_dir, "%Y-%m-%d").select(
        "file_day", "line_id", *flatten_document()
    )


def _read_latest_changesets(
    spark: SparkSession, data_dir: str, prefix_format: str
) -> DataFrame:
    changes = read_table(spark, data_dir, "doc_changes")
    folder = scratch_folder(spark, "changesets")
    changesets.append_changesets(changes, folder)
    last_day = get_change_date_range(changes)[1] or date.today()
    return changesets.read_changesets(spark, folder, last_day.strftime(prefix_format))


def scan_change_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily lists of ids to fetch from the paginated change feed."""
    folder = f"{scratch_folder(spark, 'ids')}/lists"
    return change_feed.write_changed_ids(
        read_table(spark, data_dir, "change_pages"), folder
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each successful response into a typed document, or report why it is invalid."""
    is_valid = F.col("verdict") == "ok"
    lengths = (
        F.when(is_valid, length).alias(name) for name, length in list_lengths().items()
    )
    parsed = response_log.parse_payloads(read_table(spark, data_dir, "fetch_log"))
    return parsed.select("tmdb_id", "ts", "verdict", *SCALAR_FIELDS, *lengths)


def scan_log_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a JDBC table and read back the last two days of successful responses."""
    log = read_table(spark, data_dir, "fetch_log")
    database = LogDatabase.new_table(database_url(spark))
    database.load(log)
    last_day = response_log.last_success_day(log) or date.today()
    one_day = timedelta(days=1)
    return database.read_successes(spark, last_day - one_day, last_day + one_day).drop(
        "http_status"
    )
