"""Calendar derivations of an event day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsignals.functions._util import as_col


def week_start(d) -> Column:
    """The Monday on or before the day."""
    return F.trunc(as_col(d), "week")


def month_start(d) -> Column:
    """The first day of the day's month."""
    return F.trunc(as_col(d), "month")


def date_key(d) -> Column:
    """The day as an integer ``yyyyMMdd``; NULL for a NULL day."""
    return F.date_format(as_col(d), "yyyyMMdd").cast("int")


def calendar_parts(d) -> dict[str, Column]:
    """Year, quarter and month (as long), ``yyyy-MM`` text and the English weekday."""
    day = as_col(d)
    return {
        "year": F.year(day).cast("long"),
        "quarter": F.quarter(day).cast("long"),
        "month": F.month(day).cast("long"),
        "year_month": F.date_format(day, "yyyy-MM"),
        "day_name": F.date_format(day, "EEEE"),
    }
