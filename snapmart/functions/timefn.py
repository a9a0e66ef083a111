"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day (UTC) of the month of an instant."""
    return F.trunc(utc_date(ts), "month")


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; invalid or missing text gives NULL."""
    return F.try_to_timestamp(text)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("long")


def timestamp_literal(value) -> Column:
    """A fixed instant as a timestamp column.

    Naive datetimes are taken as UTC, so the stamp does not depend on the
    time zone of the Python process or of the Spark session.
    """
    from datetime import timezone

    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
