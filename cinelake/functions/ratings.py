"""Validation rules for rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the site's rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING = 4.0


def is_rating_in_range() -> Column:
    """Return whether `rating` is within the site's scale; null for a null rating."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def has_valid_timestamp() -> Column:
    """Return whether `timestamp` is positive; null for a null timestamp."""
    return F.col("timestamp") > 0


def is_valid() -> Column:
    """Return whether the row has both an in-range rating and a valid timestamp."""
    return is_rating_in_range() & has_valid_timestamp()


def invalid_reason() -> Column:
    """Return the reason for the first failed validation check, or null for a valid row."""
    return (
        F.when(F.col("rating").isNull(), "missing_rating")
        .when(~is_rating_in_range(), "off_scale")
        .when(F.col("timestamp").isNull() | ~has_valid_timestamp(), "bad_time")
    )


def clip_to_scale(value: Column) -> Column:
    """Clip `value` to the bounds of the rating scale."""
    return F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))
