"""Date and time helpers. All timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    hour,
    lit,
    minute,
    month,
    regexp_extract,
    second,
    translate,
    unix_date,
    year,
)

ISO_SECONDS_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp_ntz literal; plain `F.lit` would use the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_iso_seconds(text: Column) -> Column:
    """Parse a leading yyyy-MM-ddTHH:mm:ss timestamp, ignoring any suffix; null if invalid."""
    return regexp_extract(text, ISO_SECONDS_PATTERN, 0).try_cast("timestamp_ntz")


def format_iso_seconds(timestamp: datetime) -> str:
    """Format `timestamp` as yyyy-MM-ddTHH:mm:ssZ, as the search API expects."""
    return timestamp.isoformat(timespec="seconds") + "Z"


def format_iso_seconds_column(timestamp: Column) -> Column:
    """Format a column like `format_iso_seconds`; `date_format` would use the session time zone."""
    return concat(translate(timestamp.cast("string").substr(1, 19), " ", "T"), lit("Z"))


def date_key(day: Column | str | date) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    if isinstance(day, date):
        return lit(day.year * 10000 + day.month * 100 + day.day)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col` in seconds, truncating each to whole seconds first."""

    def to_epoch_seconds(timestamp_col: str) -> Column:
        epoch_days = unix_date(col(timestamp_col).cast("date")).cast("bigint")
        return (
            epoch_days * 86400
            + hour(timestamp_col) * 3600
            + minute(timestamp_col) * 60
            + second(timestamp_col)
        )

    return to_epoch_seconds(end_col) - to_epoch_seconds(start_col)
