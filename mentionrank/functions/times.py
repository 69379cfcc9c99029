"""Timestamp arithmetic and formatting in UTC, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    expr,
    get_json_object,
    lit,
    named_struct,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    to_json,
    unix_micros,
    weekday,
    when,
)

HOUR = timedelta(hours=1)

TIMESTAMP_FORMAT = "yyyyMMddHHmmss"

_ISO_DAY = r"\d{4}-\d{2}-\d{2}"
_ISO_MINUTE = r"[T ]\d{2}:\d{2}"
_ISO_SECOND = r":\d{2}(?:\.\d+)?"
_ISO_ZONE = r"Z|[+-]\d{2}(?::?\d{2})?"


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add a fixed ``offset``. Unlike interval arithmetic, this is unaffected by daylight saving."""
    return timestamp_micros(unix_micros(ts) + offset // timedelta(microseconds=1))


def in_period(ts: Column, end: datetime, duration: timedelta) -> Column:
    """Check whether ``ts`` is in the half-open interval ``[end - duration, end)``."""
    return (ts >= lit(end - duration)) & (ts < lit(end))


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return to_utc_timestamp_ntz(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_date(ts)
    return date_sub(day, weekday(day))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC using the en-US locale.

    Uses ``to_json``, which accepts a time zone; ``date_format`` always uses the session time zone.
    """
    options = {"timestampFormat": pattern, "timeZone": "UTC", "locale": "en-US"}
    return get_json_object(to_json(named_struct(lit("at"), ts), options), "$.at")


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting the zone to UTC. Return null for any other input."""
    full_regex = rf"\A{_ISO_DAY}{_ISO_MINUTE}{_ISO_SECOND}(?:{_ISO_ZONE})\z"
    partial_regex = (
        rf"\A({_ISO_DAY})(?:({_ISO_MINUTE})({_ISO_SECOND})?({_ISO_ZONE})?)?\z"
    )
    parts = [
        regexp_replace(regexp_extract(text, partial_regex, group), r"\A\z", default)
        for group, default in enumerate(("no day", "T00:00", ":00", "Z"), 1)
    ]
    return (
        when(text.rlike(full_regex), text)
        .otherwise(concat(*parts))
        .try_cast("timestamp")
    )
