"""What stands behind a spike, and how spikes change when more events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.labels import actor_label
from eventsignals.operators.ranking import ordinal_within
from eventsignals.plans.marts import POSSIBLE_SPIKE

#: Fact columns whose values may drive a spike, by the name of the driver.
DRIVERS: dict[str, str] = {
    "event_code": "event_code_key",
    "province": "action_geo_adm1_code",
    "actor": "actor1_key",
}


def spike_drivers(fact: DataFrame, spikes: DataFrame, actors: DataFrame) -> DataFrame:
    """How much each event code, province and actor adds to every possible spike.

    Events are counted per country, week and value before anything is joined.
    Each count then serves the flagged week it falls in and the one that it
    precedes.  NULL is a value of its own.
    """
    before = F.lag("week_start_date").over(
        Window.partitionBy("country_key").orderBy(F.col("week_start_date").asc_nulls_last()))
    flagged = spikes.select("country_key", "country_name", "week_start_date", "spike_flag", before.alias("_before")) \
        .where(F.col("spike_flag") == POSSIBLE_SPIKE)
    weeks = flagged.select(
        F.col("country_key").alias("_country"), "country_name", "week_start_date",
        F.inline(F.array(F.struct(F.col("week_start_date").alias("_week"), F.lit(True).alias("_now")),
                         F.struct(F.col("_before").alias("_week"), F.lit(False).alias("_now")))))
    values = F.array(*(F.struct(F.lit(kind).alias("driver_type"), F.col(column).cast("string").alias("driver_value"))
                       for kind, column in DRIVERS.items()))
    counts = fact.select("country_key", "event_week_start", F.inline(values)) \
        .groupBy("country_key", "event_week_start", "driver_type", "driver_value").agg(F.count(F.lit(1)).alias("_n"))
    both = counts.join(weeks, F.col("country_key").eqNullSafe(F.col("_country"))
                       & F.col("event_week_start").eqNullSafe(F.col("_week")))
    now, then = (F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)) for which in (F.col("_now"), ~F.col("_now")))
    changes = both.groupBy("country_key", "country_name", "week_start_date", "driver_type", "driver_value").agg(
        now.alias("event_signal_count"), then.alias("previous_event_signal_count"),
        (now - then).alias("event_signal_change"))
    ranked = ordinal_within(changes, ["country_key", "week_start_date", "driver_type"],
                            [F.desc("event_signal_change"), F.asc_nulls_last("driver_value")], "driver_rank")
    # Actors whose fields hold the key's separator can share a key; the first label in order names them all.
    names = actors.groupBy(F.lit("actor").alias("_type"), F.col("actor_key").alias("_actor")).agg(
        F.min(actor_label("actor_name", "actor_code", "actor_country_code")).alias("_label"))
    label = F.when(F.col("driver_type") == "actor", actor_label("_label", F.lit(None), F.lit(None))) \
        .otherwise(F.col("driver_value"))
    named = ranked.join(names, (F.col("driver_type") == F.col("_type")) & (F.col("driver_value") == F.col("_actor")), "left")
    return named.select("country_name", "week_start_date", "driver_type", "driver_value", label.alias("driver_label"),
                        "event_signal_count", "previous_event_signal_count", "event_signal_change", "driver_rank")


def spike_revisions(stored: DataFrame, spikes: DataFrame) -> DataFrame:
    """Country weeks whose count or flag in ``spikes`` differs from a mart stored earlier, or is new."""
    earlier = stored.select(
        F.col("country_name").alias("_country"), F.col("week_start_date").alias("_week"),
        F.col("event_signal_count").alias("stored_event_signal_count"), F.col("spike_flag").alias("stored_spike_flag"))
    both = spikes.join(earlier, F.col("country_name").eqNullSafe(F.col("_country"))
                       & F.col("week_start_date").eqNullSafe(F.col("_week")), "left")
    same = (F.col("event_signal_count").eqNullSafe(F.col("stored_event_signal_count"))
            & F.col("spike_flag").eqNullSafe(F.col("stored_spike_flag")))
    added = F.col("event_signal_count") - F.coalesce("stored_event_signal_count", F.lit(0))
    return both.where(~same).select(
        "country_name", "week_start_date", "stored_event_signal_count", "event_signal_count",
        added.alias("added_event_signals"), "stored_spike_flag", "spike_flag")
