"""Data checks: each returns its violations, and passes when it returns no rows.

Row rules over one table are fused into a single aggregate of ``count_if``
terms, uniqueness over several columns shares one shuffle by stacking the
columns first, and reference checks aggregate the child's keys before the
anti join, so a check's cost stays close to one scan of its table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.calendar import month_start, week_start
from eventsignals.plans._time import day_lit


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, null_rows`` for each listed column that holds NULLs."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = counts.unpivot([], list(cols), "column_name", "null_rows")
    return rows.where(F.col("null_rows") > 0)


def _stack_keys(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).cast(value_type).alias("key_value"))
        for c in cols
    ])
    return df.select(F.inline(pairs))


def key_counts(df: DataFrame, cols: Sequence[str], value_type: str = "long") -> DataFrame:
    """``key_column, key_value, occurrences`` of every non-NULL value of the columns.

    All columns are stacked and grouped together: one shuffle, with partial
    aggregation, whatever the number of columns.
    """
    stacked = _stack_keys(df, cols, value_type).where(F.col("key_value").isNotNull())
    return stacked.groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_values(df: DataFrame, cols: Sequence[str], value_type: str = "long") -> DataFrame:
    """``key_column, key_value, occurrences`` for non-NULL values seen more than once."""
    return key_counts(df, cols, value_type).where(F.col("occurrences") > 1)


def missing_references(child: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``column_name, missing_key, fact_rows`` for child keys absent from their parent.

    ``references`` maps a child column to ``(parent, parent_key)``.  Child
    keys are aggregated first (one row per distinct key), then anti-joined,
    so the join never sees raw child rows.  NULL keys pass.
    """
    return missing_keys(key_counts(child, list(references), "string"), references)


def missing_keys(keys: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """The same from keys that are already counted (``key_column, key_value, occurrences``)."""
    parents = None
    for c, (parent, parent_key) in references.items():
        p = parent.select(F.lit(c).alias("key_column"),
                          F.col(parent_key).cast("string").alias("key_value")).distinct()
        parents = p if parents is None else parents.unionByName(p)
    missing = keys.join(parents, ["key_column", "key_value"], "left_anti")
    return missing.select(F.col("key_column").alias("column_name"),
                          F.col("key_value").alias("missing_key"), F.col("occurrences").alias("fact_rows"))


def empty_tables(counts: Mapping[str, DataFrame]) -> DataFrame:
    """``mart_name, row_count`` (0) for each named table without rows."""
    rows = None
    for name, df in counts.items():
        r = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count")
        rows = r if rows is None else rows.unionByName(r)
    return rows.where(F.col("row_count") == 0)


def wrong_derivation() -> Column:
    """True where a staged row's week or month start disagrees with the event day; NULLs pass."""
    bad_week = F.col("event_week_start") != week_start("event_date")
    bad_month = F.col("event_month_start") != month_start("event_date")
    return F.coalesce(bad_week, F.lit(False)) | F.coalesce(bad_month, F.lit(False))


def date_derivation_mismatches(staged: DataFrame) -> DataFrame:
    """Staged rows whose week or month start disagrees with the event day."""
    return staged.where(wrong_derivation()).select(
        "global_event_id", "event_date", "event_week_start", "event_month_start", "source_file")


def layer_count_mismatch(layers: Mapping[str, DataFrame]) -> DataFrame:
    """``min_row_count, max_row_count`` when the layers' row counts differ; else no row."""
    counts = None
    for name, df in layers.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("layer"), "n")
        counts = c if counts is None else counts.unionByName(c)
    summary = counts.agg(F.min("n").alias("min_row_count"), F.max("n").alias("max_row_count"))
    return summary.where(F.col("min_row_count") != F.col("max_row_count"))


def not_equal_to(fact: DataFrame, col: str, value: int, key: str) -> DataFrame:
    """Rows whose ``col`` is non-NULL and differs from ``value``."""
    return fact.where(F.col(col) != F.lit(value)).select(key, col)


def in_future(as_of: dt.date | dt.datetime | str) -> Column:
    """True where a staged row is dated after ``as_of``; the day itself passes, NULL is not true."""
    return F.col("event_date") > day_lit(as_of)


def future_dates(staged: DataFrame, as_of: dt.date | dt.datetime | str) -> DataFrame:
    """Staged rows dated after ``as_of``."""
    return staged.where(in_future(as_of)).select(
        "global_event_id", "event_date", "date_added", "source_file")


#: Counts of the fact that can't be negative.
METRICS: tuple[str, ...] = ("event_count", "num_mentions", "num_sources", "num_articles")


def any_negative(cols: Sequence[str] = METRICS) -> Column:
    """True where any of the columns is negative; NULL and zero pass."""
    return F.least(F.lit(0), *cols) < 0


def negative_metrics(fact: DataFrame, cols: Sequence[str] = METRICS, key: str = "event_signal_key") -> DataFrame:
    """Rows with any negative count."""
    return fact.where(any_negative(cols)).select(key, *cols)


def pairs_outside(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Staged rows whose (country name, code) pair is not a scope country; NULL fails.

    The country table holds one row per lookup country.
    """
    pairs = countries.select("sea_country_name", "action_geo_country_code").distinct()
    cond = ((staged["sea_country_name"] == pairs["sea_country_name"])
            & (staged["action_geo_country_code"] == pairs["action_geo_country_code"]))
    return staged.join(pairs, cond, "left_anti").select(
        "global_event_id", "sea_country_name", "action_geo_country_code")
