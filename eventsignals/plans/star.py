"""Star schema: country, date, event-code and actor dimensions and the event fact.

The fact keeps one row per staged row and is built without shuffling events:
its only join is to the country dimension, which has one row per lookup
country and is broadcast.  Dimensions are distinct sets or per-key aggregates
computed with partial (map-side) aggregation, so a hot code or actor is
combined on each executor before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.calendar import calendar_parts, date_key, month_start, week_start
from eventsignals.functions.keys import actor_key, actor_present

ACTOR_FIELDS: tuple[str, ...] = (
    "code", "name", "country_code", "type1_code", "type2_code", "type3_code",
)
DIM_ACTOR_COLUMNS: tuple[str, ...] = ("actor_key",) + tuple(f"actor_{f}" for f in ACTOR_FIELDS)

FACT_COLUMNS: tuple[str, ...] = (
    "event_signal_key", "global_event_id", "date_key", "country_key", "event_code_key",
    "actor1_key", "actor2_key", "event_date", "event_week_start", "event_month_start",
    "action_geo_full_name", "action_geo_country_code", "action_geo_adm1_code",
    "action_geo_adm2_code", "action_geo_lat", "action_geo_long", "event_count",
    "num_mentions", "num_sources", "num_articles", "avg_tone", "goldstein_scale",
    "quad_class", "quad_class_label", "is_conflict_quad", "is_public_safety_signal",
    "source_url", "source_file", "loaded_at_utc",
)

# Attributes a code's dimension row takes from one of its events.
EVENT_CODE_ATTRIBUTES: tuple[str, ...] = (
    "event_base_code", "event_root_code", "quad_class", "quad_class_label",
    "is_conflict_quad", "is_public_safety_signal",
)


def dim_country(countries: DataFrame) -> DataFrame:
    """Every staged country, with or without events."""
    return countries.select(
        F.col("sea_country_key").alias("country_key"),
        F.col("sea_country_name").alias("country_name"),
        "action_geo_country_code", "region_name", "notes",
    )


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per observed event day (not a full calendar)."""
    days = staged.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    parts = calendar_parts("event_date")
    return days.select(
        date_key("event_date").alias("date_key"),
        "event_date",
        week_start("event_date").alias("week_start_date"),
        month_start("event_date").alias("month_start_date"),
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        parts["year_month"].alias("year_month"),
        parts["day_name"].alias("day_name"),
    )


#: Pseudo-attribute of the event-code state that carries each code's row count.
_ROW_COUNT = "sample_event_count"


def event_code_partials(staged: DataFrame) -> DataFrame:
    """Mergeable per-code state, built with hash aggregation only.

    One row per (code, attribute, non-NULL value) with the lowest event id
    that carries it (``first_id``) and its row count, plus one row per code
    holding the code's total row count.  Attribute values travel as text so
    all attributes share one stacked column; every aggregate buffer is a
    long, so partial aggregation on each executor stays hash-based and a
    frequent code collapses to a handful of rows before the shuffle.
    """
    coded = staged.where(F.col("event_code").isNotNull())
    # Events of one code mostly agree on the attributes, so they are grouped
    # before each attribute gets a row of its own.
    coded = coded.groupBy("event_code", *EVENT_CODE_ATTRIBUTES).agg(
        F.min("global_event_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    entries = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
               for a in EVENT_CODE_ATTRIBUTES]
    entries.append(F.struct(F.lit(_ROW_COUNT).alias("attribute"),
                            F.lit(None).cast("string").alias("value")))
    stacked = coded.select(F.col("event_code").alias("event_code_key"), "first_id", "rows",
                           F.inline(F.array(*entries)))
    kept = stacked.where(F.col("value").isNotNull() | (F.col("attribute") == _ROW_COUNT))
    return merge_event_code_partials(kept)


def merge_event_code_partials(partials: DataFrame) -> DataFrame:
    """Merge event-code state of any number of batches (lowest id and summed rows per value)."""
    return partials.groupBy("event_code_key", "attribute", "value").agg(
        F.min("first_id").alias("first_id"), F.sum("rows").cast("long").alias("rows"))


def dim_event_code_from_partials(partials: DataFrame) -> DataFrame:
    """The event-code dimension from merged state.

    Each attribute takes the value whose lowest event id is smallest (NULL
    ids last), ties by the value; the work runs over one row per code and
    distinct value, not per event.
    """
    merged = merge_event_code_partials(partials)
    counts = merged.where(F.col("attribute") == _ROW_COUNT).select(
        "event_code_key", F.col("rows").alias(_ROW_COUNT))
    values = merged.where(F.col("attribute") != _ROW_COUNT)
    best = Window.partitionBy("event_code_key", "attribute").orderBy(
        F.col("first_id").asc_nulls_last(), F.col("value").asc())
    picked = (values.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1)
              .groupBy("event_code_key").pivot("attribute", list(EVENT_CODE_ATTRIBUTES))
              .agg(F.first("value")))
    types = {"quad_class": "int", "is_conflict_quad": "boolean", "is_public_safety_signal": "boolean"}
    attrs = [F.col(a).cast(types.get(a, "string")).alias(a) for a in EVENT_CODE_ATTRIBUTES]
    joined = counts.join(picked, "event_code_key", "left")
    return joined.select("event_code_key", *attrs, _ROW_COUNT)


def dim_event_code(staged: DataFrame) -> DataFrame:
    """One row per observed non-NULL event code, with its class and frequency.

    Each attribute is a value some event of that code carries, non-NULL
    whenever any of them has one (taken from the lowest event id).
    """
    return dim_event_code_from_partials(event_code_partials(staged))


def stack_actors(staged: DataFrame) -> DataFrame:
    """Both actor roles of every staged row in one set of columns, from one scan."""
    def role(n: int) -> Column:
        return F.struct(*[F.col(f"actor{n}_{f}").alias(f"actor_{f}") for f in ACTOR_FIELDS])

    return staged.select(F.inline(F.array(role(1), role(2))))


def dim_actor(staged: DataFrame) -> DataFrame:
    """Distinct actors seen in either role, each with its hashed key."""
    fields = [f"actor_{f}" for f in ACTOR_FIELDS]
    actors = stack_actors(staged)
    present = actors.where(actor_present(*fields[:4])).distinct()
    return present.select(actor_key(fields).alias("actor_key"), *fields)


def fact_events(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """One fact row per staged row, keyed to country, day, code and both actors.

    The country key needs both the name and the code to match; otherwise it
    is NULL and the row stays.  Repeated event ids stay, so the event key is
    not unique when the feed repeats an event (the checks report it).
    """
    keys = countries.select(
        F.col("country_key"),
        F.col("country_name").alias("_dim_name"),
        F.col("action_geo_country_code").alias("_dim_code"))
    cond = ((staged["sea_country_name"] == keys["_dim_name"])
            & (staged["action_geo_country_code"] == keys["_dim_code"]))
    joined = staged.join(keys, cond, "left")
    a1 = [f"actor1_{f}" for f in ACTOR_FIELDS]
    a2 = [f"actor2_{f}" for f in ACTOR_FIELDS]
    cols = {
        "event_signal_key": F.col("global_event_id"),
        "date_key": date_key("event_date"),
        "event_code_key": F.col("event_code"),
        "actor1_key": actor_key(a1),
        "actor2_key": actor_key(a2),
        "event_count": F.lit(1).cast("int"),
    }
    return joined.select(*[
        (cols[c].alias(c) if c in cols else F.col(c)) for c in FACT_COLUMNS
    ])
