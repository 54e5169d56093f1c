"""Intermediate results of the text operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventsignals.session import new_run_dir


def stored(df: DataFrame, purpose: str, *partitions: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written table.

    This cuts lineage: whatever reads the result scans Parquet, and a lost
    executor costs only the tasks it was running.  Rows with equal values in
    ``partitions`` share a folder.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partitions).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.select(df.columns) if partitions else written
