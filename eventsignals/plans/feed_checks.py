"""Scope and smoke checks straight from the landed feed, before any warehouse.

These answer "what did we land and how much of it is in scope?" with one scan
of the export rows each.  The lookup is broadcast (one row per country), and
per-file or per-country figures come from partial aggregates, so no step
gathers event rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.files import file_time
from eventsignals.operators.scope import in_scope_flag, mark_scope, out_of_scope, scope_events
from eventsignals.schema import EVENT_FIELDS, EXPORT_SUFFIX, FIELD_COUNT, SCOPE_KEY, SOURCE_FILE

PREVIEW_FIELDS: tuple[str, ...] = (
    "GLOBALEVENTID", "SQLDATE", "country_name", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "Actor1Name", "Actor2Name", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "NumMentions", "NumSources", "NumArticles", "AvgTone", "SOURCEURL",
)


def plain_int(c: str) -> Column:
    """Text as an int only when it is a plain integer (optionally signed, spaces around).

    Numbers beyond the int range are NULL, as they are once events are staged.
    """
    col = F.col(c)
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), col.try_cast("int"))


def scope_counts(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows read and rows in scope, in one row."""
    marked = mark_scope(feed.select(SCOPE_KEY), lookup)
    return marked.agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count_if(in_scope_flag()).alias("rows_in_scope"))


def country_coverage(raw: DataFrame) -> DataFrame:
    """Per scope country: rows, and the earliest and latest raw event-day text.

    Days are compared as text (binary order), so junk values take part.
    Text minima and maxima cannot use hash aggregation, so rows are first
    counted per country and distinct day text (hash-aggregated and combined
    on each executor); the text comparison then runs over one row per
    distinct day instead of over every event.
    """
    per_day = raw.groupBy(F.col("sea_country_name").alias("country_name"),
                          F.col(SCOPE_KEY).alias("action_geo_country_code"),
                          F.col("SQLDATE").alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("country_name", "action_geo_country_code").agg(
        F.sum("_rows").alias("event_signal_count"),
        F.min("_day").alias("earliest_sqldate"),
        F.max("_day").alias("latest_sqldate"))


def country_summary(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per scope country, straight from the feed: rows, summed counts and mean tone.

    Counts that are not plain integers count as NULL; a sum over only NULL
    stays NULL.
    """
    scoped = scope_events(feed.select(SCOPE_KEY, "NumMentions", "NumSources", "NumArticles",
                                      "AvgTone"), lookup, country_col="country_name")
    return scoped.groupBy("country_name", F.col(SCOPE_KEY).alias("action_geo_country_code")).agg(
        F.count(F.lit(1)).alias("spark_event_signal_count"),
        F.sum(plain_int("NumMentions")).alias("spark_total_mentions"),
        F.sum(plain_int("NumSources")).alias("spark_total_sources"),
        F.sum(plain_int("NumArticles")).alias("spark_total_articles"),
        F.avg(F.col("AvgTone").try_cast("double")).alias("spark_avg_tone"),
    )


def top_out_of_scope_codes(feed: DataFrame, lookup: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent non-empty location codes outside the lookup."""
    outside = out_of_scope(feed.select(SCOPE_KEY), lookup)
    counts = outside.groupBy(F.col(SCOPE_KEY).alias("action_geo_country_code")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col("action_geo_country_code").asc()).limit(n)


def _smallest_ids(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest event id as a number, ties by file, then by the full row text.

    Ids and files are ranked first, each task keeping its best ``n``.  Only rows
    up to the last id among those can be chosen, so the text of all 61 fields
    is built for these alone.
    """
    number = F.col("GLOBALEVENTID").try_cast("decimal(38,0)")
    order = [number.asc_nulls_last(), F.col(SOURCE_FILE).asc_nulls_last()]
    first = rows.select(number.alias("_id"), SOURCE_FILE).orderBy(
        F.col("_id").asc_nulls_last(), F.col(SOURCE_FILE).asc_nulls_last()).limit(n).select("_id").collect()
    if len(first) == n and first[-1]["_id"] is not None:
        rows = rows.where(number <= F.lit(first[-1]["_id"]))
    row_text = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in EVENT_FIELDS])
    return rows.orderBy(*order, row_text.asc()).limit(n)


def preview_scoped_events(feed: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` in-scope rows with the smallest event id, sixteen raw fields each."""
    return _smallest_ids(scope_events(feed, lookup, country_col="country_name"), n).select(*PREVIEW_FIELDS)


#: Fields shown when previewing the feed before scoping.
FEED_PREVIEW_FIELDS: tuple[str, ...] = (
    "GLOBALEVENTID", "SQLDATE", "Actor1Name", "Actor2Name", "EventCode", "EventRootCode",
    "QuadClass", "NumMentions", "AvgTone", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "SOURCEURL", SOURCE_FILE,
)


def preview_feed_rows(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` feed rows with the smallest event id, in or out of scope, before any typing."""
    return _smallest_ids(feed, n).select(*FEED_PREVIEW_FIELDS)


def _file_time(col: str = SOURCE_FILE) -> Column:
    return file_time(F.col(col), EXPORT_SUFFIX)


def latest_file_smoke(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """The newest landed export file: its rows and in-scope rows.

    One scan aggregates per file; the newest file is then picked from that
    per-file table.
    """
    marked = mark_scope(feed.select(SOURCE_FILE, SCOPE_KEY), lookup)
    per_file = marked.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(in_scope_flag()).alias("rows_in_scope"))
    newest = per_file.orderBy(_file_time().desc_nulls_last(), F.col(SOURCE_FILE).desc()).limit(1)
    return newest.select(SOURCE_FILE, "row_count", "rows_in_scope",
                         F.lit(FIELD_COUNT).cast("int").alias("field_count"))


def latest_files_scope_coverage(feed: DataFrame, lookup: DataFrame, n: int = 96) -> DataFrame:
    """Scope coverage over the ``n`` newest landed export files only.

    One scan aggregates per file and country; the ``n`` newest files are
    picked from the per-file totals (one row per file) and semi-joined back.
    """
    marked = mark_scope(feed.select(SOURCE_FILE, SCOPE_KEY, "SQLDATE"), lookup)
    # Hash-aggregate per file and, for in-scope rows, country and day text
    # first; text minima and maxima then run over that small table.
    per_day = marked.groupBy(SOURCE_FILE, F.col("_scope_country").alias("country_name"),
                             F.when(in_scope_flag(), F.col(SCOPE_KEY)).alias("action_geo_country_code"),
                             F.when(in_scope_flag(), F.col("SQLDATE")).alias("_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(in_scope_flag()).alias("in_scope_rows"))
    files = (per_day.select(SOURCE_FILE).distinct()
             .orderBy(_file_time().desc_nulls_last(), F.col(SOURCE_FILE).desc()).limit(n))
    chosen = per_day.join(files, SOURCE_FILE, "left_semi")
    # Out-of-scope rows fold into one group per file (no country, code or day),
    # so the table below has at most one row per scope country plus one; the
    # file total is a sum over that table.
    in_scope = F.col("country_name").isNotNull()
    per_country = chosen.groupBy("country_name", "action_geo_country_code").agg(
        F.sum("rows").alias("_rows"),
        F.sum("in_scope_rows").alias("event_signal_count"),
        F.min("_day").alias("earliest_sqldate"),
        F.max("_day").alias("latest_sqldate"))
    everything = Window.partitionBy()
    with_total = (per_country.withColumn("rows_read_in_files", F.sum("_rows").over(everything))
                  .where(in_scope))
    return with_total.select("country_name", "action_geo_country_code", "rows_read_in_files",
                             "event_signal_count", "earliest_sqldate", "latest_sqldate")
