"""Intermediate table helpers for steps with corpus-scale shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelake.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as an intermediate table in the shared folder, with shuffle file cleanup enabled.

    Spark otherwise keeps shuffle files until they are garbage collected, up to 30 minutes later, so
    files from every step would accumulate on executor disks. The setting does not affect results.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for an input that grows with the corpus, so trial and full runs use the same plan."""
    return df.hint("merge")
