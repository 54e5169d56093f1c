"""Runnable jobs: each takes ``(spark, snapshot_folder)`` and returns its result DataFrame.

A snapshot folder holds the feed's tables as Parquet (see
:mod:`eventsignals.sources.tables`).  Jobs that store tables write them to a
fresh warehouse folder under the session's ``spark.checkpoint.dir``; the
returned DataFrame is lazy or reads the stored table.  No event row reaches
the driver; only results bounded by the setup do (the sixty check counts,
the lookup's country names, file lists).
"""
