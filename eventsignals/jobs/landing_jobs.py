"""Jobs over the feed listing, the landing zone and landed archives."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventsignals.jobs._common import DEFAULT_RUN, build, publish_csv, snapshot, warehouse
from eventsignals.plans import inventory as inv
from eventsignals.plans import manifest as man
from eventsignals.plans.gaps import feed_gaps as _feed_gaps
from eventsignals.plans.warehouse import RunConfig
from eventsignals.sources import archives as arc
from eventsignals.sources.landing import landed_paths as _landed_paths


class NoListedFileError(RuntimeError):
    """Raised when the listing announces no event export file."""


def _window(as_of: str | None, days: int | None) -> RunConfig:
    """The default run, with another clock or window length if given."""
    return replace(DEFAULT_RUN, as_of=as_of or DEFAULT_RUN.as_of, days=DEFAULT_RUN.days if days is None else days)


def file_inventory(spark: SparkSession, folder: str, as_of: str | None = None,
                   days: int | None = None) -> DataFrame:
    """Event export files of the window (90 days by default), exported as CSV."""
    b = build(spark, folder, run=_window(as_of, days))
    return publish_csv(b.warehouse, b.inventory, "file_inventory", ["file_datetime_utc", "filename"], one_file=False)


def inventory_summary(spark: SparkSession, folder: str, as_of: str | None = None,
                      days: int | None = None) -> DataFrame:
    """File count, time range and summed sizes of the window."""
    return inv.inventory_summary(build(spark, folder, run=_window(as_of, days)).inventory)


def files_per_day(spark: SparkSession, folder: str, as_of: str | None = None,
                  days: int | None = None) -> DataFrame:
    """Inventory files per UTC day."""
    return inv.files_per_day(build(spark, folder, run=_window(as_of, days)).inventory)


def inventory_edge_dates(spark: SparkSession, folder: str, as_of: str | None = None,
                         days: int | None = None) -> DataFrame:
    """First and last five inventory days with their file counts."""
    return inv.inventory_edge_dates(build(spark, folder, run=_window(as_of, days)).inventory)


def latest_files(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The newest listed export file(s); fails when none is listed."""
    found = inv.latest_files(snapshot(spark, folder).feed_listing, n=n)
    return man.require_rows(found, NoListedFileError, "the listing names no event export file")


def landed_paths(spark: SparkSession, folder: str, glob: str = "*",
                 root: str = DEFAULT_RUN.landing_root) -> DataFrame:
    """Distinct files present under the landing root."""
    return _landed_paths(snapshot(spark, folder).landing_files, root, glob)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The window's files with their landing state; fails on an empty window; exported as CSV."""
    b = build(spark, folder)
    man.require_rows(b.inventory, man.EmptyInventoryError, "the window holds no export file")
    return publish_csv(b.warehouse, b.manifest, "landing_manifest", one_file=False)


def manifest_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest files per landing status."""
    return man.status_counts(build(spark, folder).manifest)


def backlog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Download and extraction backlog of the window in one row."""
    return man.backlog_totals(build(spark, folder).manifest)


def plan_fetch(spark: SparkSession, folder: str, limit: int = DEFAULT_RUN.fetch_limit,
               order: str = DEFAULT_RUN.fetch_order) -> DataFrame:
    """The next capped batch of window files to download, ``latest`` or ``oldest`` first."""
    return man.plan_fetch(build(spark, folder).manifest, limit, order)


def latest_manifest_files(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The newest five window files with their landing state, as the manifest run prints them."""
    return man.latest_manifest_files(build(spark, folder).manifest, n)


def ready_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted export files ready to load."""
    return man.ready_files(build(spark, folder).manifest)


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A status for each landed, unextracted archive."""
    s = snapshot(spark, folder)
    return arc.audit_archives(s.archives, s.landing_files)


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive member lines without exactly 61 fields, stored beside the raw table."""
    lines = arc.quarantine_malformed_lines(snapshot(spark, folder).archives)
    return warehouse(spark).write(lines, "raw", "quarantined_lines")


def ingest_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Files selected, downloaded and extracted by one fetch run, and the failures."""
    b = build(spark, folder)
    selected = man.fetch_run(b.manifest, b.run.fetch_limit, b.run.fetch_order)
    archives = b.snapshot.archives
    chosen = archives.join(selected, archives["path"] == selected["zip_local_path"], "left_semi")
    return man.ingest_outcome(selected, arc.audit_archives(chosen, b.snapshot.landing_files))


def feed_gaps(spark: SparkSession, folder: str, as_of: str | None = None, days: int | None = None) -> DataFrame:
    """Stretches of the window whose event files were never published, fetched or extracted."""
    b = build(spark, folder, run=_window(as_of, days))
    return _feed_gaps(b.inventory, b.snapshot.landing_files, b.run.landing_root, b.run.as_of, b.run.days)
