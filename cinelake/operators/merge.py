"""Whole-row upserts by key.

Columns are matched by name, and columns missing from either side are filled with nulls.
Rows with a null key are excluded and left to the caller to handle. The target table is only
filtered against the update keys, so it is not shuffled as long as those are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import max_row_per_key
from cinelake.storage import materialize


def drop_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop rows with a null key."""
    return df.filter(F.col(key).isNotNull())


def exclude_updated_keys(
    target: DataFrame, updates: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the target rows whose key does not occur in `updates`."""
    updated_keys = materialize(
        drop_null_keys(updates, key).select(key).distinct(), "touched"
    )
    return skew_safe_join(drop_null_keys(target, key), updated_keys, key, "anti")


def upsert(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Replace the target rows of each updated key with all its distinct update rows, and insert new keys."""
    distinct_updates = drop_null_keys(updates, key).distinct()
    return exclude_updated_keys(target, updates, key).unionByName(
        distinct_updates, allowMissingColumns=True
    )


def get_latest_versions(
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `version_cols`. The `ties` columns break ties and are then dropped."""
    return max_row_per_key(
        updates.dropna(subset=list(keys)), keys, [*version_cols, *ties]
    ).drop(*ties)


def apply_latest_versions(
    target: DataFrame,
    latest_updates: DataFrame,
    version_cols: Sequence[str],
    key: str = "id",
) -> DataFrame:
    """Upsert `latest_updates` (one row per key), except where the target row has a higher version.

    Target rows without a version are treated as older than any update.
    """
    target = drop_null_keys(target, key).unionByName(
        latest_updates.limit(0), allowMissingColumns=True
    )
    version = F.struct(*version_cols)
    update_versions = latest_updates.select(key, version.alias("_rival"))
    unchanged = skew_safe_join(
        target, update_versions, key, "anti", version <= F.col("_rival")
    )
    versioned = target.dropna(how="all", subset=list(version_cols))
    stale_update_keys = skew_safe_join(
        versioned, update_versions, key, "semi", version > F.col("_rival")
    ).select(key)
    return unchanged.unionByName(
        latest_updates.join(stale_update_keys, key, "anti"), allowMissingColumns=True
    )


def upsert_versioned(
    target: DataFrame,
    updates: DataFrame,
    version_cols: Sequence[str],
    key: str = "id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Upsert, keeping the highest version per key even when updates are replayed or arrive out of order."""
    latest_updates = materialize(
        get_latest_versions(updates, [key], version_cols, ties), "newest"
    )
    return apply_latest_versions(target, latest_updates, version_cols, key)
