"""Calendar arithmetic on date strings, epoch seconds and TIMESTAMP_NTZ values.

Spark's built-in formatting and truncation use the session time zone, which shifts results
and breaks in daylight saving gaps. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_date(date_str: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return F.when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), date_str.try_cast("date")
    )


def release_parts(date_str: Column) -> list[Column]:
    """Extract the release_year, release_month and release_day columns from a release date string."""
    release_date = parse_date(date_str)
    return [
        F.year(release_date).alias("release_year"),
        F.month(release_date).alias("release_month"),
        F.dayofmonth(release_date).alias("release_day"),
    ]


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def epoch_year(seconds: Column) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(epoch_date(seconds))


def epoch_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of their UTC month."""
    return F.trunc(epoch_date(seconds), "month")


def epoch_hour(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (F.pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def format_epoch(seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in UTC."""
    minute = (F.pmod(seconds, SECONDS_PER_HOUR) / 60).cast("int")
    time_parts = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (epoch_hour(seconds), minute, F.pmod(seconds, 60))
    )
    return F.concat(
        epoch_date(seconds).cast("string"), F.lit(" "), F.concat_ws(":", *time_parts)
    )


def calendar_parts(seconds: Column, time_zone: str = "UTC") -> dict[str, Column]:
    """Extract the year, month, day, hour, ISO week and weekday (1 is Sunday) from epoch seconds in `time_zone`."""
    if time_zone != "UTC":
        # Clamp to avoid timestamp overflow; out-of-range values use the UTC offset at the nearest bound.
        clamped = F.least(F.greatest(seconds, F.lit(-(2**42))), F.lit(2**42))
        seconds = F.try_add(
            seconds,
            F.unix_seconds(
                F.from_utc_timestamp(F.timestamp_seconds(clamped), time_zone)
            )
            - clamped,
        )
    day = epoch_date(seconds)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": epoch_hour(seconds),
        "week": F.weekofyear(day),
        "weekday": F.dayofweek(day),
    }


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def day_key(timestamp: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as the yyyy-MM-dd key used in file paths."""
    return timestamp.cast("date").cast("string")


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether `day` is in the half-open range [`start`, `end`); None leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= day >= F.lit(start.isoformat()).cast("date")
    if end is not None:
        condition &= day < F.lit(end.isoformat()).cast("date")
    return condition
