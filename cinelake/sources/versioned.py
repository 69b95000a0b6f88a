"""A versioned Parquet table that can be overwritten without affecting concurrent readers."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake import storage
from cinelake.schemas import make_struct
from cinelake.sources.tables import literal_table, write_parquet


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: its data path, schema and writer-supplied notes.

    Paths are relative to the table directory, so the table can be moved. Only data registered
    with `VersionedTable.adopt` has an absolute URI.
    """

    number: int
    rows_path: str
    schema: dict[str, Any]
    notes: dict[str, Any]
    rejected_path: str | None = None
    n_rejected: int = 0


class VersionedTable:
    """A table that writes each version to a new directory and publishes it in a numbered commit file.

    Readers use the latest commit, so they never see a partial write, and a failed write leaves the
    previous version intact. A table should have one writer at a time. Old versions are never
    deleted by this class; expire them with a storage retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = f"{folder}/commits"

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        commit_files = storage.list_names(self.spark, self._commits)
        if not commit_files:
            return None
        return Commit(
            **json.loads(
                storage.read_text(self.spark, f"{self._commits}/{commit_files[-1]}")
            )
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit`, defaulting to the latest version."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"no committed table in {self.folder}")
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            self._resolve(commit.rows_path)
        )

    def read_rejected(self, commit: Commit) -> DataFrame:
        """Read the quarantined rows of `commit`, which must have a `rejected_path`."""
        return self.spark.read.parquet(self._resolve(commit.rejected_path))

    def notes(self, name: str, schema: StructType) -> DataFrame:
        """Return the fields of the note `name`, with one row per commit that contains it."""
        if self.latest() is None:
            return literal_table(self.spark, [], schema)
        commits = self.spark.read.schema(
            make_struct(notes=make_struct(**{name: schema}))
        ).json(self._commits)
        return commits.filter(f"notes.{name} is not null").select(f"notes.{name}.*")

    def adopt(self, path: str) -> Commit:
        """Register an existing Parquet table as the next version without moving or copying its data."""
        path = storage.qualify_path(self.spark, path)
        schema = self.spark.read.parquet(path).schema
        return self._publish(
            Commit(self._number_after(self.latest()), path, schema.jsonValue(), {})
        )

    def commit(
        self,
        rows: DataFrame,
        parent: Commit | None,
        rejected: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Commit `rows` as the version after `parent` and quarantine any `rejected` rows.

        Raises FileExistsError if another writer has committed since `parent` was read.
        """
        number = self._number_after(parent)
        version_dir = f"v{number:08d}-{uuid4().hex[:8]}"
        rows_path, rejected_path, n_rejected = f"{version_dir}/rows", None, 0
        if rejected is None:
            rows.write.parquet(self._resolve(rows_path))
        else:
            rejected_path = f"{version_dir}/quarantine"
            _, n_rejected = storage.run_concurrently(
                self.spark,
                lambda: rows.write.parquet(self._resolve(rows_path)),
                lambda: write_parquet(rejected, self._resolve(rejected_path)),
            )
        schema = rows.schema.jsonValue()
        return self._publish(
            Commit(
                number, rows_path, schema, dict(notes or {}), rejected_path, n_rejected
            )
        )

    def _resolve(self, path: str) -> str:
        return path if ":/" in path else f"{self.folder}/{path}"

    @staticmethod
    def _number_after(parent: Commit | None) -> int:
        return parent.number + 1 if parent else 1

    def _publish(self, commit: Commit) -> Commit:
        commit_json = json.dumps(asdict(commit), default=str)
        storage.create_text_file(
            self.spark, self._commits, f"{commit.number:08d}.json", commit_json
        )
        return commit
