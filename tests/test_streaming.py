"""The streaming refresh ends equal to a batch rebuild, across restarts and replays."""

from __future__ import annotations

import os
import threading

from pyspark.sql import functions as F

from compare import rows_close
from eventsignals.plans.staging import load_raw
from eventsignals.plans.warehouse import RunConfig
from eventsignals.sources.tables import Warehouse

RUN = RunConfig(as_of="2026-06-01T00:00:00Z")


def land(rows, files, landing, first_stamp):
    """Write the rows of ``files`` under ``landing`` as the feed would land them, in order."""
    rows.where(F.col("source_file").isin(files)).write.mode("append").partitionBy(
        "source_file").parquet(landing)
    for i, name in enumerate(files):
        folder = f"{landing}/source_file={name}"
        for part in os.listdir(folder):
            os.utime(f"{folder}/{part}", (first_stamp + i, first_stamp + i))


def same(a, b):
    return rows_close([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_a_written_table_is_read_back_without_another_job(spark, tmp_path):
    """A micro-batch writes some twenty tables, so looking into the files of each for its schema adds up."""
    context = spark.sparkContext
    context.setJobGroup("write-back", "one small table")
    try:
        stored = Warehouse(spark, str(tmp_path)).write(spark.range(3).coalesce(1), "state", "few")
        assert len(context.statusTracker().getJobIdsForGroup("write-back")) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert stored.count() == 3
