"""Date and timestamp expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTES = r"\d\d?:\d\d"

# Patterns for the timestamp formats that ``parse_timestamp`` supports.
ANY_TIMESTAMP_PATTERN = rf"^{_DAY}( {_MINUTES}|[ T]{_MINUTES}:\d\d(\.\d+)?)?\z"
SECONDS_TIMESTAMP_PATTERN = rf"^{_DAY} {_MINUTES}:\d\d\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def utc_day(column: str = "date") -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_hour(column: str = "date") -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.expr(f"int(pmod(floor(unix_seconds({column}) / 3600), 24))")


def hour_start(column: str) -> Column:
    return F.expr(f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)")


def week_start(column: str = "date") -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(utc_day(column), "week")


def month_start(column: str = "date") -> Column:
    return F.trunc(utc_day(column), "month")


def month_label(column: str = "date") -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring_index(utc_day(column).cast("string"), "-", 2)


def in_month(month: str, column: str = "date") -> Column:
    """Check whether a timestamp is in the ``yyyy-MM`` month, using a range filter to allow predicate pushdown."""
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (F.col(column) >= timestamp_literal(start)) & (
        F.col(column) < timestamp_literal(end)
    )


def in_last_days(now: datetime, days: float, column: str = "date") -> Column:
    """Check whether a timestamp is strictly later than ``now`` minus ``days``.

    There is no upper bound, so future timestamps caused by clock skew are included.
    """
    return F.col(column) > timestamp_literal(now - timedelta(days=days))


def in_last_whole_days(now: datetime, days: int, column: str = "date") -> Column:
    """Like ``in_last_days``, but exclude the day on which the window starts."""
    window_start = (now.astimezone(UTC) if now.tzinfo else now) - timedelta(days=days)
    first_day = datetime(
        window_start.year, window_start.month, window_start.day, tzinfo=UTC
    ) + timedelta(days=1)
    return F.col(column) >= timestamp_literal(first_day)


def parse_timestamp(cell: Column, pattern: str = ANY_TIMESTAMP_PATTERN) -> Column:
    """Read text such as ``2026-04-01_10:00:00`` as UTC; other layouts and impossible dates give null."""
    text = F.replace(cell, F.lit("_"), F.lit(" "))
    length = F.length(text)
    suffix = (
        F.when(length == 10, " 00:00:00Z").when(length <= 16, ":00Z").otherwise("Z")
    )
    return F.when(text.rlike(pattern), F.concat(text, suffix).try_cast("timestamp"))
