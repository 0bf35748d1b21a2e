"""Date and timestamp helpers. Parsing is strict because Spark casts ``2026-05`` to 1 May."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, lit, trunc, when

from ledgerloom.schemas import DATE, TIME

DateLike = date | str

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def as_date(value: DateLike | None) -> date | None:
    """Convert an argument to a date, returning ``None`` for ``None`` or an empty string."""
    if not value:
        return None
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(_DATE_PATTERN, value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(value)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session and system time zones."""
    return lit(as_utc(timestamp).isoformat()).cast(TIME)


def date_literal(value: DateLike) -> Column:
    """Return a date literal, cast from a string because PySpark cannot pass years before 1000."""
    return lit(as_date(value).isoformat()).cast("date")


def date_between(start: DateLike | None, end: DateLike | None) -> Column:
    """Check whether ``date`` is within the inclusive bounds, each of which is optional."""
    condition = lit(True)
    if start:
        condition &= col("date") >= date_literal(start)
    if end:
        condition &= col("date") <= date_literal(end)
    return condition


def month_start(date_column: Column | str = "date") -> Column:
    """Truncate a date to its month, which is cheaper to group by than the ``month_key`` string."""
    return trunc(date_column, "month")


def month_key(date_column: Column | str = "date") -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_column, "yyyy-MM")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast(DATE))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast(TIME))
