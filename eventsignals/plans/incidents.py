"""Candidate incidents for an analyst's review, from public-safety event signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events belong to one incident only if they agree in these.
INCIDENT_KEYS: tuple[str, ...] = ("country_name", "action_geo_feature_id", "event_root_code")
#: Location type of events of which only the country is known.
COUNTRY_ONLY = "1"


def safety_events(current: DataFrame) -> DataFrame:
    """The dated public-safety events that name a place within a country, with what incidents need."""
    placed = (F.col("event_date").isNotNull() & F.col("action_geo_feature_id").isNotNull()
              & (F.col("action_geo_type") != COUNTRY_ONLY))
    return current.where(F.col("is_public_safety_signal") & placed).select(
        F.col("sea_country_name").alias("country_name"), "action_geo_feature_id", "event_root_code", "event_date",
        "action_geo_full_name", "source_url")


def safety_incidents(events: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """One row per incident: a place and kind of event on days at most ``max_gap_days`` apart.

    Days are chained, not events, so a place with very many events is no longer
    than its calendar.  Articles are distinct addresses, outlets their distinct hosts.
    ``events`` is read twice; pass a stored table.
    """
    keys = list(INCIDENT_KEYS)
    days = events.groupBy(*keys, "event_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("action_geo_full_name").alias("_place"))
    by_day = Window.partitionBy(*keys).orderBy("event_date")
    gap = F.datediff("event_date", F.lag("event_date").over(by_day))
    begins = days.withColumn("_begins", F.when(gap.isNull() | (gap > max_gap_days), F.col("event_date")))
    days = begins.withColumn("first_event_date", F.last("_begins", ignorenulls=True).over(by_day))
    incidents = days.groupBy(*keys, "first_event_date").agg(
        F.max("event_date").alias("last_event_date"), F.min("_place").alias("place_name"),
        F.sum("_n").alias("event_signal_count"),
        F.min_by("event_date", F.struct(-F.col("_n"), "event_date")).alias("peak_date"))

    host = F.nullif(F.regexp_extract(F.lower("source_url"), r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    articles = events.where(F.col("source_url").isNotNull()).join(
        days.select(*keys, "event_date", "first_event_date"), [*keys, "event_date"]) \
        .select(*keys, "first_event_date", "source_url").distinct()
    outlets = articles.groupBy(*keys, "first_event_date", host.alias("_host")).agg(F.count(F.lit(1)).alias("_articles")) \
        .groupBy(*keys, "first_event_date").agg(
        F.sum("_articles").alias("article_count"), F.count("_host").alias("outlet_count"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return incidents.join(outlets, [*keys, "first_event_date"], "left").select(
        *keys, "first_event_date", "last_event_date", "place_name", "event_signal_count",
        none("article_count"), none("outlet_count"), "peak_date")
