"""Scope and smoke jobs straight from the landed export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.jobs._common import DEFAULT_RUN, build, publish_csv, snapshot
from eventsignals.plans import feed_checks
from eventsignals.plans.staging import load_raw


def scope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows in scope."""
    s = snapshot(spark, folder)
    return feed_checks.scope_counts(s.event_export, s.country_lookup)


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows per scope country with the earliest and latest raw event day."""
    s = snapshot(spark, folder)
    raw = load_raw(s.event_export, s.country_lookup, DEFAULT_RUN.as_of)
    return feed_checks.country_coverage(raw)


def top_out_of_scope_codes(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The ``n`` most frequent out-of-scope location codes."""
    s = snapshot(spark, folder)
    return feed_checks.top_out_of_scope_codes(s.event_export, s.country_lookup, n)


def latest_files_scope_coverage(spark: SparkSession, folder: str, n: int = 96) -> DataFrame:
    """Scope coverage over the ``n`` newest landed export files."""
    s = snapshot(spark, folder)
    return feed_checks.latest_files_scope_coverage(s.event_export, s.country_lookup, n)


def preview_scoped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty in-scope raw rows with sixteen chosen fields."""
    s = snapshot(spark, folder)
    return feed_checks.preview_scoped_events(s.event_export, s.country_lookup)


def preview_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten landed feed rows, in or out of scope, as the source smoke check shows them."""
    return feed_checks.preview_feed_rows(snapshot(spark, folder).event_export)


def latest_file_smoke(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and in-scope rows of the newest landed export file."""
    s = snapshot(spark, folder)
    return feed_checks.latest_file_smoke(s.event_export, s.country_lookup)


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope events per country straight from the files, exported as CSV."""
    b = build(spark, folder)
    summary = feed_checks.country_summary(b.snapshot.event_export, b.lookup)
    return publish_csv(b.warehouse, summary, "country_summary", [F.desc("spark_event_signal_count"), "country_name"])
