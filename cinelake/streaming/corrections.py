"""Compute deltas to per-movie rating totals using stateful stream processing.

The state stores the latest rating for each (user, movie) pair in compressed form. Pairs are hashed into
a fixed number of buckets, which bounds the number of Python calls and keeps bucket sizes balanced
regardless of ID distribution or user and movie skew. Only the micro-batch is shuffled, and only the
buckets it affects are read and rewritten. If the state exceeds executor memory,
set spark.sql.streaming.stateStore.providerClass to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelake.functions.ratings import is_valid
from cinelake.schemas import DOUBLE, LONG, make_struct

TOTALS_SCHEMA = make_struct(
    movieid=LONG, n_users=LONG, total=DOUBLE, last_timestamp=LONG
)

# Sized for about a billion ratings, or 8 MB of uncompressed state per bucket.
STATE_BUCKETS = 4096

_RATING_DTYPE = np.dtype(
    [("userid", "<i8"), ("movieid", "<i8"), ("timestamp", "<i8"), ("rating", "<f8")]
)


def score_corrections(ratings: DataFrame, n_buckets: int = STATE_BUCKETS) -> DataFrame:
    """Return a stream of `TOTALS_SCHEMA` deltas that add each new rating (+1) and retract the one it replaces (-1).

    Duplicate, stale and invalid ratings, and those with a null user or movie ID, do not affect the totals.
    `n_buckets` must not change when resuming from a checkpoint.
    """
    valid_ratings = ratings.where(is_valid()).select(*_RATING_DTYPE.names).dropna()

    def update_state(
        _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_bucket_state(frames, state, n_buckets)

    state_schema = "n_cells int, n_ratings long, ratings binary"
    return (
        valid_ratings.mapInPandas(_deduplicate_batches, valid_ratings.schema)
        .withColumn("cell", F.pmod(F.xxhash64("userid", "movieid"), F.lit(n_buckets)))
        .groupBy("cell")
        .applyInPandasWithState(
            update_state,
            TOTALS_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _deduplicate_batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest rating per (user, movie) pair in each frame, so a hot key does not overload its bucket."""
    return (frame[_latest_rating_mask(_to_structured_array(frame))] for frame in frames)


def _update_bucket_state(
    frames: Iterable[pd.DataFrame], state: GroupState, n_buckets: int
) -> Iterator[pd.DataFrame]:
    if state.exists and state.get[0] != n_buckets:
        raise ValueError(f"the checkpoint has {state.get[0]} cells, not {n_buckets}")
    current_ratings = (
        _decompress_ratings(*state.get[1:])
        if state.exists
        else np.empty(0, _RATING_DTYPE)
    )
    for frame in frames:
        combined = np.concatenate([_to_structured_array(frame), current_ratings])
        is_current = _latest_rating_mask(combined)
        was_current = np.arange(len(combined)) >= len(frame)
        has_changed = is_current != was_current
        rows = combined[has_changed]
        sign = np.where(is_current[has_changed], 1, -1)
        yield pd.DataFrame(
            dict(
                zip(
                    TOTALS_SCHEMA.names,
                    (rows["movieid"], sign, sign * rows["rating"], rows["timestamp"]),
                )
            )
        )
        current_ratings = combined[is_current]
    state.update((n_buckets, len(current_ratings), _compress_ratings(current_ratings)))


def _compress_ratings(ratings: np.ndarray) -> bytes:
    """Byte-shuffle and compress the records. Grouping bytes by position helps because most positions barely vary."""
    return pa.compress(
        ratings.view(np.uint8).reshape(-1, _RATING_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_ratings(n_ratings: int, compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, n_ratings * _RATING_DTYPE.itemsize, "zstd"), np.uint8
    )
    return np.frombuffer(
        byte_planes.reshape(_RATING_DTYPE.itemsize, n_ratings).T.tobytes(),
        _RATING_DTYPE,
    )


def _to_structured_array(frame: pd.DataFrame) -> np.ndarray:
    records = np.empty(len(frame), _RATING_DTYPE)
    for name in _RATING_DTYPE.names:
        records[name] = frame[name]
    return records


def _latest_rating_mask(ratings: np.ndarray) -> np.ndarray:
    """Return a mask of the latest rating per (user, movie) pair, breaking ties by highest rating, then last row."""
    sort_indices = np.lexsort([ratings[name] for name in reversed(_RATING_DTYPE.names)])
    user_ids = ratings["userid"][sort_indices]
    movie_ids = ratings["movieid"][sort_indices]
    is_current = np.ones(len(ratings), bool)
    is_current[sort_indices[:-1]] = (user_ids[1:] != user_ids[:-1]) | (
        movie_ids[1:] != movie_ids[:-1]
    )
    return is_current
