"""Stretches of the rolling window without a usable event file."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name, file_time
from eventsignals.plans._time import to_utc
from eventsignals.schema import EXPORT_ZIP_SUFFIX

#: The feed publishes one event file per slot of this many seconds.
SLOT_SECONDS = 900
#: What is known of a slot's file, best first; the first one is no gap.
STATES: tuple[str, ...] = ("covered", "empty", "not_extracted", "not_downloaded", "not_listed")


def feed_gaps(inventory: DataFrame, files: DataFrame, root: str, as_of: dt.datetime | str,
              days: int = 90) -> DataFrame:
    """The longest unbroken runs of slots that lack a usable file for the same reason.

    Listing rows, landed archives and landed files each say how far a slot's
    file got; the best of them is the slot's state.  The final windows run over
    one row per slot, so their size is bounded by the calendar.
    """
    end = to_utc(as_of)
    first, last = (math.ceil(t.timestamp() / SLOT_SECONDS) for t in (end - dt.timedelta(days=days), end))
    root = root.rstrip("/")
    csv_suffix = EXPORT_ZIP_SUFFIX.removesuffix(".zip")
    path = F.col("path")

    def lies_in(folder: str, suffix: str):
        return path.rlike(f"^{re.escape(f'{root}/{folder}/')}[0-9]{{14}}{re.escape(suffix)}$")

    extracted = files.where(lies_in("csv", csv_suffix)).select(
        file_time(base_name(path), csv_suffix).alias("time"),
        F.when(F.col("length") > 0, 0).otherwise(1).alias("state"))
    fetched = files.where(lies_in("zip", EXPORT_ZIP_SUFFIX)).select(
        file_time(base_name(path), EXPORT_ZIP_SUFFIX).alias("time"), F.lit(2).alias("state"))
    listed = inventory.select(F.col("file_datetime_utc").alias("time"), F.lit(3).alias("state"))
    slots = files.sparkSession.range(first, last).select(
        F.timestamp_seconds(F.col("id") * SLOT_SECONDS).alias("time"), F.lit(4).alias("state"))

    second = F.unix_seconds("time")
    known = (extracted.union(fetched).union(listed).union(slots)
             .where((second >= first * SLOT_SECONDS) & (second < last * SLOT_SECONDS) & (second % SLOT_SECONDS == 0))
             .groupBy("time").agg(F.min("state").alias("state")).where(F.col("state") > 0))
    # Slots of one run keep the same distance to their position among slots of their state.
    position = F.row_number().over(Window.partitionBy("state").orderBy("time"))
    runs = known.withColumn("_run", F.unix_seconds("time") / SLOT_SECONDS - position)
    return runs.groupBy("state", "_run").agg(
        F.min("time").alias("gap_start"), F.max("time").alias("gap_end"), F.count(F.lit(1)).alias("slot_count"),
    ).select("gap_start", "gap_end", F.element_at(F.array(*map(F.lit, STATES)), F.col("state") + 1).alias("gap_state"),
             "slot_count")
