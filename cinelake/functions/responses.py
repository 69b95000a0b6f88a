"""Column expressions for the movie service's HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status codes that the jobs handle explicitly.
OK = 200
NOT_FOUND = 404
THROTTLED = 429


def has_status(*codes: int) -> Column:
    """Return whether the response has one of the given status codes."""
    return F.col("http_status").isin(*codes)


def succeeded() -> Column:
    """Return whether the request succeeded (HTTP 200)."""
    return has_status(OK)


def is_terminal_status() -> Column:
    """Return whether the status is terminal, meaning the request should not be retried."""
    return has_status(OK, NOT_FOUND)


def fetch_date() -> Column:
    """Return the date of the request; midnight belongs to the new day."""
    return F.col("ts").cast("date")


def success_time_bounds() -> list[Column]:
    """Return the first_success and last_success aggregates, which are null for a group with no successes."""
    success_ts = F.when(succeeded(), F.col("ts"))
    return [
        F.min(success_ts).alias("first_success"),
        F.max(success_ts).alias("last_success"),
    ]
