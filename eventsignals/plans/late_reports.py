"""How many events a recent week will hold once late reports are in.

Events are reported up to a year after they happened.  What earlier weeks gained
one, two, three ... weeks later tells how far a recent week's count will still
grow, so that an unfinished week isn't mistaken for a calm one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.calendar import week_start
from eventsignals.plans._time import day_lit, to_utc


def _weeks_between(first, last) -> Column:
    return F.floor(F.datediff(last, first) / 7).cast("int")


def _factors(delays: DataFrame) -> DataFrame:
    """By how much a week of each age will still grow: ``age_weeks, factor``.

    ``delays`` holds the number of events by the week's age and by delay, so it
    grows with the calendar only.  Growth from delay d to d + 1 compares what
    all weeks older than d held after so many weeks.
    """
    steps = delays.where("age_weeks > 0").withColumn("d", F.explode(F.sequence(F.lit(0), F.col("age_weeks") - 1)))
    sums = steps.groupBy("d").agg(
        F.sum(F.when(F.col("delay") <= F.col("d") + 1, F.col("n"))).alias("later"),
        F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("earlier"))
    growth = sums.select("d", F.coalesce(F.col("later") / F.col("earlier"), F.lit(1.0)).alias("growth"))
    return growth.select(F.col("d").alias("age_weeks"), F.product("growth").over(Window.orderBy(F.desc("d"))).alias("factor"))


def expected_weekly_counts(staged: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Reported and expected events of every country and week before ``as_of``, a Monday.

    Only weeks since the first delivery count, as older ones were never reported
    from their start.  ``expected_count`` is never below ``reported_count``.
    """
    until = F.lit(to_utc(as_of).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    seen = staged.where(F.col("event_date").isNotNull() & (F.col("date_added") < until)).groupBy(
        F.col("sea_country_name").alias("country_name"), F.col("event_week_start").alias("week_start_date"),
        week_start(F.to_date("date_added")).alias("_delivered")).agg(F.count(F.lit(1)).alias("n"))
    last_week = F.date_sub(week_start(day_lit(to_utc(as_of).date())), 7)
    first_week = seen.agg(F.min("_delivered")).scalar()
    counted = seen.where((F.col("week_start_date") >= first_week) & (F.col("week_start_date") <= last_week)).select(
        "country_name", "week_start_date", _weeks_between(F.col("week_start_date"), last_week).alias("age_weeks"),
        F.greatest(_weeks_between(F.col("week_start_date"), F.col("_delivered")), F.lit(0)).alias("delay"), "n")
    factors = _factors(counted.groupBy("age_weeks", "delay").agg(F.sum("n").alias("n")))
    weeks = counted.groupBy("country_name", "week_start_date", "age_weeks").agg(F.sum("n").alias("reported_count"))
    return weeks.join(factors, "age_weeks", "left").select(
        "country_name", "week_start_date", "age_weeks", "reported_count",
        (F.col("reported_count") * F.coalesce("factor", F.lit(1.0))).alias("expected_count"))
