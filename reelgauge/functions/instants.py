"""Timestamp and local date helpers."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.functions.text import regexp_extract_or_null

# Default time zone for reporting analysis dates, call dates and posting weeks.
REPORTING_ZONE = "Asia/Jerusalem"

_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"\A([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN}))\z"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are ambiguous and raise ``ValueError``."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(UTC)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal, so that every table in a run gets exactly the same value."""
    return F.lit(to_utc(timestamp).isoformat()).cast("timestamp")


def local_date(timestamp: Column, zone: str = REPORTING_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def monday_of(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(F.next_day(date, "Monday"), 7)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with an offset. Return null if it is invalid or before 1970."""
    parsed = regexp_extract_or_null(text, _ISO_TIMESTAMP_PATTERN).try_cast("timestamp")
    return F.when(F.unix_micros(parsed) >= 0, parsed)
