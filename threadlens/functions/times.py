"""Epoch-second conversions. All are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a whole-second timestamp: ``floor`` first, null stays null."""
    return F.timestamp_seconds(F.floor(seconds))


def utc_day(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def timestamp_utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """The timestamp of the start of the UTC hour holding an epoch-second value."""
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def processing_time(now: dt.datetime | None = None) -> Column:
    """The time rows are processed: the query's ``current_timestamp()``, or a fixed instant."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(now.timestamp()))
