"""Data-check jobs: each builds the tables it checks, records its verdict and returns its violations.

``stored_in`` names a kept warehouse: a check then reads the tables stored there
instead of the feed, and its verdict replaces its earlier one in that warehouse's
quality report, so that all verdicts stand together.  Run such checks one at a time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventsignals.jobs._common import DEFAULT_RUN, build
from eventsignals.operators import checks
from eventsignals.plans import marts
from eventsignals.plans.quality import DECLARED_RULES, MART_NAMES


def check_staged_not_null(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    found = checks.null_counts(b.staged, DECLARED_RULES["stg_events"].not_null)
    return b.record_check("staged_not_null", found)


def check_fact_keys_unique(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    found = checks.duplicate_values(b.fact, ["event_signal_key", "global_event_id"], "long")
    return b.record_check("fact_keys_unique", found)


def check_fact_references(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    found = checks.missing_references(b.fact, {
        "date_key": (b.dim_date, "date_key"),
        "country_key": (b.dim_country, "country_key"),
        "event_code_key": (b.dim_event_code, "event_code_key"),
    })
    return b.record_check("fact_references", found)


def check_marts_not_empty(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    # Marts keep every group of these counts, so there is no need to rank or describe them first.
    groups = dict(zip(MART_NAMES, (marts.weekly_signals(b.fact), marts.event_counts(b.fact), marts.actor_counts(b.fact))))
    return b.record_check("marts_not_empty", checks.empty_tables(groups))


def check_date_derivations(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    return b.record_check("date_derivations", checks.date_derivation_mismatches(b.staged))


def check_layer_row_counts(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    found = checks.layer_count_mismatch({"raw": b.raw, "staging": b.staged, "fact": b.fact})
    return b.record_check("layer_row_counts", found)


def check_event_count_is_one(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    return b.record_check("event_count_is_one",
                          checks.not_equal_to(b.fact, "event_count", 1, "event_signal_key"))


def check_no_future_dates(spark: SparkSession, folder: str,
                          as_of: str = DEFAULT_RUN.as_of, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, run=replace(DEFAULT_RUN, as_of=as_of), stored_in=stored_in)
    return b.record_check("no_future_dates", checks.future_dates(b.staged, b.run.as_of_date))


def check_non_negative_metrics(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    return b.record_check("non_negative_metrics", checks.negative_metrics(b.fact))


def check_country_scope(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, stored_in=stored_in)
    return b.record_check("country_scope", checks.pairs_outside(b.staged, b.countries))


def quality_report(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    """All sixty checks with a violation count and verdict each (stored)."""
    return build(spark, folder, store_all=True, stored_in=stored_in).quality
