"""The current version of every event, when exports repeat or resend rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX = "0123456789ABCDEF"


def _latest_first(name: str) -> Column:
    """Text that sorts the column's values in descending order, NULL last."""
    turned = F.translate(F.hex(F.col(name).cast("string")), _HEX, _HEX[::-1])
    return F.coalesce(F.concat(turned, F.lit("G")), F.lit("H"))


def current_events(staged: DataFrame) -> DataFrame:
    """One row per event id, with ``version_count``, the number of staged rows that had it.

    The row added last wins, then the one of the greatest source file, then the
    smallest value column by column; NULL loses everywhere.  Rows without an id
    are left out.  The winner is the minimum of one struct per row, so tasks
    combine their rows before the shuffle and an event sent very often is never
    gathered in one place.
    """
    order = [_latest_first("date_added").alias("_added"), _latest_first("source_file").alias("_file")]
    for name in staged.columns:
        order += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]
    best = staged.where(F.col("global_event_id").isNotNull()).groupBy(F.col("global_event_id").alias("_id")).agg(
        F.min(F.struct(*order)).alias("_row"), F.count(F.lit(1)).alias("version_count"))
    return best.select(*(F.col(f"_row.{name}").alias(name) for name in staged.columns), "version_count")
