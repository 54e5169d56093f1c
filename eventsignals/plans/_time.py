"""Literal instants and days for run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp`` literal for a UTC instant, independent of the session zone."""
    text = to_utc(value).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def day_lit(value: dt.date | dt.datetime | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = to_utc(value).date()
    elif isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.isoformat()).cast("date")
