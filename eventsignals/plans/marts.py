"""Analysis marts: weekly spike monitoring, event-code profile and actor profile.

Each mart aggregates the fact on its keys first (partial, then final hash
aggregate) and only then joins dimension attributes, so joins and windows run
over aggregated rows.  Ranks use :func:`ordinal_within`, which never gathers a
country's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.operators.measures import flag_counts, signal_measures
from eventsignals.operators.ranking import ordinal_within, period_change, share_of_group, top_within
from eventsignals.plans.star import ACTOR_FIELDS

SPIKE_COLUMNS: tuple[str, ...] = (
    "country_key", "country_name", "action_geo_country_code", "week_start_date",
    "event_signal_count", "previous_week_event_signal_count", "week_on_week_change",
    "week_on_week_ratio", "conflict_signal_count", "public_safety_signal_count",
    "total_mentions", "total_sources", "total_articles", "avg_tone",
    "avg_goldstein_scale", "spike_flag",
)

EVENT_PROFILE_COLUMNS: tuple[str, ...] = (
    "country_key", "country_name", "action_geo_country_code", "event_code_key",
    "event_base_code", "event_root_code", "quad_class", "quad_class_label",
    "is_conflict_quad", "is_public_safety_signal", "event_signal_count",
    "total_mentions", "total_sources", "total_articles", "avg_tone",
    "avg_goldstein_scale", "share_of_country_events", "country_event_rank",
)

ACTOR_PROFILE_COLUMNS: tuple[str, ...] = (
    "country_key", "country_name", "action_geo_country_code", "actor_key", "actor_code",
    "actor_name", "actor_country_code", "actor_type1_code", "actor_type2_code",
    "actor_type3_code", "actor_position", "actor_event_signal_count",
    "conflict_signal_count", "public_safety_signal_count", "total_mentions",
    "total_sources", "total_articles", "avg_tone", "avg_goldstein_scale",
    "country_actor_rank",
)

NO_PRIOR_WEEK = "No prior week"
POSSIBLE_SPIKE = "Possible spike"
NORMAL = "Normal / monitor"


def _country_names(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("country_key").alias("_c_key"), "country_name", "action_geo_country_code")


def attach_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Country name and code by ``country_key`` (left join; NULL keys stay)."""
    names = _country_names(countries)
    return df.join(names, df["country_key"] == names["_c_key"], "left").drop("_c_key")


def spike_flag(count: Column, previous: Column, change: Column, ratio: Column,
               ratio_threshold: float = 2.0, min_count: int = 10,
               min_change: int = 10) -> Column:
    """First match wins: no previous week; ratio and volume, or change; else normal."""
    spike = ((ratio >= F.lit(ratio_threshold)) & (count >= F.lit(min_count))) | (change >= F.lit(min_change))
    return (F.when(previous.isNull(), NO_PRIOR_WEEK)
            .when(spike, POSSIBLE_SPIKE)
            .otherwise(NORMAL))


def weekly_signals(fact: DataFrame) -> DataFrame:
    """Row count, flag counts and measures per country and event week."""
    return fact.groupBy("country_key", F.col("event_week_start").alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("event_signal_count"), *flag_counts(), *signal_measures())


def spike_monitor(fact: DataFrame, countries: DataFrame, ratio_threshold: float = 2.0,
                  min_count: int = 10, min_change: int = 10) -> DataFrame:
    """Weekly volume per country, change from the previous observed week, and a spike flag.

    A NULL country or week forms a group of its own.  Gaps are not filled:
    the previous week is the latest earlier week that has rows.
    """
    return spikes_from_weekly(weekly_signals(fact), countries, ratio_threshold,
                              min_count, min_change)


def spikes_from_weekly(weekly: DataFrame, countries: DataFrame, ratio_threshold: float = 2.0,
                       min_count: int = 10, min_change: int = 10) -> DataFrame:
    """The spike mart from weekly totals (one row per country and week)."""
    changed = period_change(
        weekly, ["country_key"], "week_start_date", "event_signal_count",
        previous="previous_week_event_signal_count", change="week_on_week_change",
        ratio="week_on_week_ratio", places=2)
    flagged = changed.withColumn("spike_flag", spike_flag(
        F.col("event_signal_count"), F.col("previous_week_event_signal_count"),
        F.col("week_on_week_change"), F.col("week_on_week_ratio"),
        ratio_threshold, min_count, min_change))
    return attach_country(flagged, countries).select(*SPIKE_COLUMNS)


def _ranked(df: DataFrame, order: list[Column], name: str, top: int | None) -> DataFrame:
    """Rows with their rank within the country; all of them, or the first ``top``."""
    if top is None:
        return ordinal_within(df, ["country_key"], order, name)
    return top_within(df, ["country_key"], order, top, name)


def event_profile(fact: DataFrame, countries: DataFrame, event_codes: DataFrame, top: int | None = None) -> DataFrame:
    """Each country's event-code mix: counts, measures, share and rank.

    The share is taken over the country's whole fact before any top-N cut;
    the rank orders by count descending, then code text with NULL last.
    Code attributes come from the event-code dimension.  ``top`` keeps each
    country's first codes only.
    """
    return event_profile_from_counts(event_counts(fact), countries, event_codes, top)


def event_counts(fact: DataFrame) -> DataFrame:
    """Row count and measures per country and event code (a NULL code is a group)."""
    return fact.groupBy("country_key", "event_code_key").agg(
        F.count(F.lit(1)).alias("event_signal_count"), *signal_measures())


def event_profile_from_counts(counts: DataFrame, countries: DataFrame,
                              event_codes: DataFrame, top: int | None = None) -> DataFrame:
    """The event profile from per-country, per-code totals: share, rank and attributes."""
    order = [F.col("event_signal_count").desc(), F.col("event_code_key").asc_nulls_last()]
    share = lambda df: share_of_group(df, ["country_key"], "event_signal_count", "share_of_country_events", places=4)
    # Ranking all codes stores the counts, so the totals behind the shares do not read the fact again.
    ranked = share(_ranked(counts, order, "country_event_rank", None)) if top is None \
        else _ranked(share(counts), order, "country_event_rank", top)
    codes = event_codes.select(
        F.col("event_code_key").alias("_code_key"), "event_base_code", "event_root_code",
        "quad_class", "quad_class_label", "is_conflict_quad", "is_public_safety_signal")
    with_codes = ranked.join(codes, ranked["event_code_key"] == codes["_code_key"], "left").drop("_code_key")
    return attach_country(with_codes, countries).select(*EVENT_PROFILE_COLUMNS)


ACTOR_1 = "Actor 1"
ACTOR_2 = "Actor 2"


def stack_roles(fact: DataFrame) -> DataFrame:
    """One row per non-NULL actor key of each fact row, tagged with its role.

    Both roles come from a single scan; each role row carries the event's
    full flags and measures, so an event counts once per role.
    """
    carried = ["country_key", "is_conflict_quad", "is_public_safety_signal",
               "num_mentions", "num_sources", "num_articles", "avg_tone", "goldstein_scale"]
    roles = F.array(
        F.struct(F.lit(ACTOR_1).alias("actor_position"), F.col("actor1_key").alias("actor_key")),
        F.struct(F.lit(ACTOR_2).alias("actor_position"), F.col("actor2_key").alias("actor_key")),
    )
    stacked = fact.select(*carried, F.inline(roles))
    return stacked.where(F.col("actor_key").isNotNull())


def actor_profile(fact: DataFrame, countries: DataFrame, actors: DataFrame, top: int | None = None) -> DataFrame:
    """Each country's actors by role, with flags, measures and one rank over both roles.

    The rank orders by count descending, then actor name, code and key with
    NULL last, then ``Actor 1`` before ``Actor 2``.  ``top`` keeps each
    country's first actors only.
    """
    return actor_profile_from_counts(actor_counts(fact), countries, actors, top)


def actor_counts(fact: DataFrame) -> DataFrame:
    """Role rows, flag counts and measures per country, actor and role."""
    return stack_roles(fact).groupBy("country_key", "actor_key", "actor_position").agg(
        F.count(F.lit(1)).alias("actor_event_signal_count"), *flag_counts(), *signal_measures())


def actor_profile_from_counts(counts: DataFrame, countries: DataFrame,
                              actors: DataFrame, top: int | None = None) -> DataFrame:
    """The actor profile from per-country, per-actor, per-role totals: attributes and rank."""
    attrs = actors.select(F.col("actor_key").alias("_a_key"),
                          *[f"actor_{f}" for f in ACTOR_FIELDS])
    described = counts.join(attrs, counts["actor_key"] == attrs["_a_key"], "left").drop("_a_key")
    order = [
        F.col("actor_event_signal_count").desc(),
        F.col("actor_name").asc_nulls_last(),
        F.col("actor_code").asc_nulls_last(),
        F.col("actor_key").asc_nulls_last(),
        F.col("actor_position").asc(),
        F.col("actor_country_code").asc_nulls_last(),
        F.col("actor_type1_code").asc_nulls_last(),
        F.col("actor_type2_code").asc_nulls_last(),
        F.col("actor_type3_code").asc_nulls_last(),
    ]
    ranked = _ranked(described, order, "country_actor_rank", top)
    return attach_country(ranked, countries).select(*ACTOR_PROFILE_COLUMNS)
