"""Reader-facing reports over the marts: slices, top-N, leaderboards and headline figures.

Reports filter and cut inside the plan so only their final rows reach the
caller.  Sorting is applied here, at the reporting edge, and nowhere earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.labels import actor_label, series_label

SPIKE_REPORT_COLUMNS: tuple[str, ...] = (
    "country_name", "week_start_date", "event_signal_count", "previous_week_event_signal_count",
    "week_on_week_change", "week_on_week_ratio", "conflict_signal_count",
    "public_safety_signal_count", "total_mentions", "total_sources", "total_articles",
    "avg_tone", "spike_flag",
)
TOP_EVENTS_COLUMNS: tuple[str, ...] = (
    "country_name", "event_code_key", "event_root_code", "quad_class_label", "is_conflict_quad",
    "is_public_safety_signal", "event_signal_count", "share_of_country_events",
    "country_event_rank", "total_mentions", "total_sources", "total_articles", "avg_tone",
)
TOP_ACTORS_COLUMNS: tuple[str, ...] = (
    "country_name", "actor_position", "actor_label", "actor_code", "actor_country_code",
    "actor_type1_code", "actor_event_signal_count", "conflict_signal_count",
    "public_safety_signal_count", "country_actor_rank", "total_mentions", "total_sources",
    "total_articles", "avg_tone",
)


def for_country(df: DataFrame, country: str | None) -> DataFrame:
    """Keep one country's rows (exact, case-sensitive name), or all when ``None``."""
    return df if country is None else df.where(F.col("country_name") == F.lit(country))


def top_per_group(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    """Rows whose stored rank is at most ``n``."""
    return df.where(F.col(rank_col) <= n)


def spike_report(spikes: DataFrame, country: str | None = None) -> DataFrame:
    """Weekly spikes, newest week and largest volume first."""
    return (for_country(spikes, country)
            .select(*SPIKE_REPORT_COLUMNS)
            .orderBy(F.col("week_start_date").desc_nulls_last(),
                     F.col("event_signal_count").desc_nulls_last(),
                     F.col("country_name").asc_nulls_last()))


def top_events_report(profile: DataFrame, n: int = 10, country: str | None = None) -> DataFrame:
    """Each country's top ``n`` event codes with share and measures."""
    return (top_per_group(for_country(profile, country), "country_event_rank", n)
            .select(*TOP_EVENTS_COLUMNS)
            .orderBy(F.col("country_name").asc_nulls_last(), F.col("country_event_rank").asc()))


def with_actor_label(profile: DataFrame) -> DataFrame:
    return profile.withColumn("actor_label",
                              actor_label("actor_name", "actor_code", "actor_country_code"))


def top_actors_report(profile: DataFrame, n: int = 10, country: str | None = None) -> DataFrame:
    """Each country's top ``n`` actors by role, with a readable label."""
    return (with_actor_label(top_per_group(for_country(profile, country), "country_actor_rank", n))
            .select(*TOP_ACTORS_COLUMNS)
            .orderBy(F.col("country_name").asc_nulls_last(), F.col("country_actor_rank").asc()))


def _leaderboard(rows: DataFrame, value: str, rank_col: str, country: str | None,
                 n: int) -> DataFrame:
    if country is not None:
        return for_country(rows, country)
    return rows.orderBy(F.col(value).desc(), F.col("country_name").asc_nulls_last(),
                        F.col(rank_col).asc()).limit(n)


def event_leaderboard(profile: DataFrame, country: str | None = None, per_country: int = 10,
                      n: int = 20) -> DataFrame:
    """The overall top ``n`` codes among every country's top ``per_country``, labelled."""
    rows = top_per_group(profile, "country_event_rank", per_country)
    picked = _leaderboard(rows, "event_signal_count", "country_event_rank", country, n)
    return picked.select(series_label("country_name", "event_code_key").alias("label"),
                         "country_name", "event_code_key", "event_signal_count",
                         "country_event_rank")


def actor_leaderboard(profile: DataFrame, country: str | None = None, per_country: int = 10,
                      n: int = 20) -> DataFrame:
    """The overall top ``n`` actors among every country's top ``per_country``, labelled."""
    rows = with_actor_label(top_per_group(profile, "country_actor_rank", per_country))
    picked = _leaderboard(rows, "actor_event_signal_count", "country_actor_rank", country, n)
    return picked.select(series_label("country_name", "actor_label").alias("label"),
                         "country_name", "actor_position", "actor_label",
                         "actor_event_signal_count", "country_actor_rank")


def weekly_trend_series(spikes: DataFrame, country: str | None = None) -> DataFrame:
    """Long-form weekly series per country for trend charts."""
    rows = spikes.where(F.col("week_start_date").isNotNull() & F.col("country_name").isNotNull())
    return for_country(rows, country).select(
        "week_start_date", "country_name", "event_signal_count", "spike_flag")


def weekly_matrix(spikes: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Weeks as rows, one column of summed counts per country, gaps as 0.

    ``countries`` names the pivot columns explicitly, so Spark does not have
    to collect the distinct values first.
    """
    rows = spikes.where(F.col("week_start_date").isNotNull())
    pivoted = rows.groupBy("week_start_date").pivot("country_name", list(countries)).agg(
        F.sum("event_signal_count"))
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return pivoted.select("week_start_date", *(F.coalesce(quoted(name), F.lit(0)).alias(name) for name in countries))


def country_options(spikes: DataFrame) -> DataFrame:
    """Distinct non-NULL country names a reader can choose from."""
    return spikes.where(F.col("country_name").isNotNull()).select("country_name").distinct()


def fact_kpis(fact: DataFrame) -> DataFrame:
    """Fact rows and exact distinct countries and event codes, in one row."""
    return fact.agg(
        F.count(F.lit(1)).alias("event_signal_rows"),
        F.count_distinct("country_key").alias("countries"),
        F.count_distinct("event_code_key").alias("event_codes"),
    )


def summary_metrics(fact: DataFrame, actors: DataFrame) -> DataFrame:
    """``metric, value`` rows summarising the fact and the actor dimension."""
    kpis = fact_kpis(fact).select(
        F.col("event_signal_rows").alias("event_rows"),
        F.col("countries").alias("countries_in_fact"),
        F.col("event_codes").alias("event_codes_in_fact"))
    fact_rows = kpis.unpivot([], ["event_rows", "countries_in_fact", "event_codes_in_fact"],
                             "metric", "value")
    actor_rows = actors.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("actors_in_dim_actor").alias("metric"), "value")
    return fact_rows.unionByName(actor_rows)
