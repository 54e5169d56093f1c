"""Shared plumbing of the jobs: the default run and where a run writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from eventsignals.plans.warehouse import ALL_TABLES, RunConfig, WarehouseBuild
from eventsignals.session import new_run_dir
from eventsignals.sources.tables import FeedSnapshot, Warehouse

#: The reporting run a snapshot is cut for: its clock (window end, load time
#: and the no-future-dates check), a 90-day window and the landing root.
DEFAULT_RUN = RunConfig(as_of="2026-06-01T00:00:00Z")


def snapshot(spark: SparkSession, folder: str) -> FeedSnapshot:
    return FeedSnapshot(spark, folder)


def warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse folder for this run, under the shared checkpoint folder."""
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def build(spark: SparkSession, folder: str, *store: str, store_all: bool = False,
          run: RunConfig = DEFAULT_RUN, include_archives: bool = False,
          stored_in: str | None = None) -> WarehouseBuild:
    """A warehouse build that stores the named tables, or every table with ``store_all``.

    ``stored_in`` names a warehouse folder to keep: tables it holds are read
    from there, missing ones are added.  By default each run has its own folder.
    """
    target = warehouse(spark) if stored_in is None else Warehouse(spark, stored_in)
    return WarehouseBuild(snapshot(spark, folder), target, run, include_archives,
                          store=ALL_TABLES if store_all else frozenset(store), reuse=stored_in is not None)


def publish_csv(wh: Warehouse, df: DataFrame, name: str, order: Sequence[Column | str] = (),
                one_file: bool = True) -> DataFrame:
    """Compute a report once, export it as CSV with a header and return the stored rows in ``order``."""
    stored = wh.write(df, "reports", name)
    ordered = stored.orderBy(*order) if order else stored
    wh.export_csv(ordered, name, one_file=one_file)
    return ordered
