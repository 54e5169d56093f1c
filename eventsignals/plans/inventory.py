"""The feed listing as a file inventory over a rolling window.

A listing line is ``SIZE MD5 URL``: whitespace-separated tokens with the URL
last.  Only event export archives count (names ending ``.export.CSV.zip``,
case-sensitive) whose 14 digits before the suffix are a real UTC time.  The
listing is read once and every derived table is a projection, filter or small
aggregate of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name, file_time
from eventsignals.functions.numeric import size_bytes, size_mb
from eventsignals.plans._time import instant_lit, to_utc
from eventsignals.schema import EXPORT_ZIP_SUFFIX

INVENTORY_COLUMNS: tuple[str, ...] = (
    "file_datetime_utc", "file_date", "file_hour", "file_minute", "filename", "file_url",
    "size_field_1_bytes", "size_field_2_bytes", "size_field_1_mb", "size_field_2_mb",
)

# Unicode-aware whitespace split, like splitting the line on any white space.
_TOKEN = r"(?U)\S+"


def parse_listing(lines: DataFrame, min_tokens: int = 1,
                  suffix: str = EXPORT_ZIP_SUFFIX) -> DataFrame:
    """Listing lines that name an event export archive, with time and sizes.

    Keeps lines with at least ``min_tokens`` tokens whose last token ends
    with ``suffix`` and whose file time is real.  Sizes are the first and
    second tokens before the URL when present and all ASCII digits.
    """
    tokens = F.regexp_extract_all(F.col("line"), F.lit(_TOKEN), 0)
    n = F.size(tokens)
    url = F.try_element_at(tokens, F.lit(-1))
    parsed = lines.select(
        url.alias("file_url"),
        F.when(n >= 2, F.try_element_at(tokens, F.lit(1))).alias("_size1"),
        F.when(n >= 3, F.try_element_at(tokens, F.lit(2))).alias("_size2"),
        n.alias("_tokens"),
    ).where((F.col("_tokens") >= min_tokens) & F.col("file_url").endswith(suffix))
    name = base_name(F.col("file_url"))
    digits = F.regexp_extract(name, r"([0-9]{14})" + suffix.replace(".", r"\.") + "$", 1)
    with_time = parsed.select(
        "file_url", "_size1", "_size2",
        name.alias("filename"),
        digits.alias("_digits"),
        file_time(name, suffix).alias("file_datetime_utc"),
    ).where(F.col("file_datetime_utc").isNotNull())
    d = F.col("_digits")
    b1 = size_bytes("_size1")
    b2 = size_bytes("_size2")
    return with_time.select(
        "file_datetime_utc",
        F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2)).alias("file_date"),
        F.substring(d, 9, 2).cast("long").alias("file_hour"),
        F.substring(d, 11, 2).cast("long").alias("file_minute"),
        "filename", "file_url",
        b1.alias("size_field_1_bytes"),
        b2.alias("size_field_2_bytes"),
        size_mb(b1).alias("size_field_1_mb"),
        size_mb(b2).alias("size_field_2_mb"),
    )


def rolling_window(entries: DataFrame, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Entries whose file time is not earlier than ``as_of - days`` (no upper bound)."""
    start = to_utc(as_of) - dt.timedelta(days=days)
    return entries.where(F.col("file_datetime_utc") >= instant_lit(start))


def file_inventory(lines: DataFrame, as_of: dt.datetime | str, days: int = 90) -> DataFrame:
    """Event export files in the window; repeated listing lines stay."""
    return rolling_window(parse_listing(lines), as_of, days).select(*INVENTORY_COLUMNS)


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """File count, time range and summed (already rounded) sizes in MB."""
    return inventory.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("file_datetime_utc").alias("earliest_file_datetime_utc"),
        F.max("file_datetime_utc").alias("latest_file_datetime_utc"),
        F.sum("size_field_1_mb").alias("total_size_field_1_mb"),
        F.sum("size_field_2_mb").alias("total_size_field_2_mb"),
    )


def files_per_day(inventory: DataFrame) -> DataFrame:
    """``file_count`` per UTC ``file_date``."""
    return inventory.groupBy("file_date").agg(F.count(F.lit(1)).alias("file_count"))


def inventory_edge_dates(inventory: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` inventory days with their file counts.

    The daily counts hold one row per day of the window, so both top-n
    picks run over a table bounded by the window length.
    """
    daily = files_per_day(inventory)
    first = daily.orderBy(F.col("file_date").asc()).limit(n).select(
        F.lit("first").alias("edge"), "file_date", "file_count")
    last = daily.orderBy(F.col("file_date").desc()).limit(n).select(
        F.lit("last").alias("edge"), "file_date", "file_count")
    return first.unionByName(last)


def latest_files(lines: DataFrame, n: int = 1, min_tokens: int = 3) -> DataFrame:
    """The newest ``n`` distinct export files the listing announces (no window).

    One row per file name, with its smallest URL; ties by name.
    """
    entries = parse_listing(lines, min_tokens=min_tokens)
    per_file = entries.groupBy("filename").agg(
        F.max("file_datetime_utc").alias("file_datetime_utc"),
        F.min("file_url").alias("file_url"))
    return (per_file.orderBy(F.col("file_datetime_utc").desc(), F.col("filename").asc())
            .limit(n).select("filename", "file_datetime_utc", "file_url"))
