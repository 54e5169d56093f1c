"""Positions, shares and period-over-period change within groups.

Ranking a large group must not gather the group into one task: one country
can hold a third of all rows.  :func:`ordinal_within` therefore ranks with a
global range-partitioned sort, counts each group's rows per sorted partition,
and adds the counts of earlier partitions as an offset.  Only one row per
(partition, group) travels to the offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.functions.numeric import rounded_ratio
from eventsignals.session import shared_dir


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                   name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order_cols`` must make the order total within a group (end with a
    unique key) so the result is deterministic.  NULL group values form a
    group of their own.

    The sorted rows are checkpointed to the shared checkpoint folder before
    they are read twice, so both reads see the same partitioning and ids even
    when an executor is lost and a task reruns.
    """
    shared_dir(df.sparkSession)
    groups = list(group_cols)
    sort_cols = [F.col(g).asc_nulls_last() for g in groups] + list(order_cols)
    sorted_rows = (df.orderBy(*sort_cols)
                   .withColumn("_rank_part", F.spark_partition_id())
                   .withColumn("_rank_pos", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    per_part = (sorted_rows.groupBy("_rank_part", *groups)
                .agg(F.min("_rank_pos").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_n")))
    earlier = (Window.partitionBy(*groups).orderBy("_rank_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.withColumn("_rank_offset", F.coalesce(F.sum("_rank_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias("_o_" + g) for g in groups],
                             F.col("_rank_part").alias("_o_part"), "_rank_first", "_rank_offset")
    cond = sorted_rows["_rank_part"] == offsets["_o_part"]
    for g in groups:
        cond = cond & sorted_rows[g].eqNullSafe(offsets["_o_" + g])
    # One offset row per (sorted partition, group), at most partitions + groups
    # rows: adaptive execution sees that size and leaves the sorted rows in place.
    joined = sorted_rows.join(offsets, cond, "inner")
    position = (F.col("_rank_offset") + F.col("_rank_pos") - F.col("_rank_first") + F.lit(1)).cast("long")
    return joined.withColumn(name, position).select(*df.columns, name)


#: Spark keeps the best rows of a group within each task, before any shuffle, up to this many.
MOST_KEPT_PER_TASK = 1000


def top_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows of each group with their 1-based position.

    Each task sends on no more than its own first ``n`` rows of a group, so
    nothing is sorted as a whole.  For large ``n`` all rows are ranked.
    """
    if n > MOST_KEPT_PER_TASK:
        return ordinal_within(df, group_cols, order_cols, name).where(F.col(name) <= n)
    groups = list(group_cols)
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_cols))
    return df.withColumn(name, position).where(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))


def share_of_group(df: DataFrame, group_cols: Sequence[str], value: str, name: str,
                   places: int = 4) -> DataFrame:
    """Add ``name``: ``value`` over its group's total, rounded to ``places``.

    Group totals come from a partial-then-final aggregate joined back on the
    group key (NULL-safe), so no group is gathered into one task.
    """
    groups = list(group_cols)
    totals = df.groupBy(*groups).agg(F.sum(value).alias("_group_total"))
    totals = totals.select(*[F.col(g).alias("_t_" + g) for g in groups], "_group_total")
    cond = None
    for g in groups:
        term = df[g].eqNullSafe(totals["_t_" + g])
        cond = term if cond is None else cond & term
    joined = df.join(totals, cond, "left")
    return (joined.withColumn(name, rounded_ratio(F.col(value), F.col("_group_total"), places))
            .select(*df.columns, name))


def period_change(df: DataFrame, key_cols: Sequence[str], period: str, value: str,
                  previous: str, change: str, ratio: str, places: int = 2) -> DataFrame:
    """Compare each period with the key's previous *observed* period.

    Gaps are skipped, a NULL period sorts last.  ``change`` is the value
    minus the previous value (a missing previous counts as 0); ``ratio`` is
    their quotient rounded to ``places``, NULL without a previous value or
    when it is 0.  The window runs over one row per key and period, so its
    groups are bounded by the calendar, not by the event volume.
    """
    w = Window.partitionBy(*key_cols).orderBy(F.col(period).asc_nulls_last())
    prev = F.lag(F.col(value)).over(w)
    with_prev = df.withColumn(previous, prev.cast("long"))
    return (with_prev
            .withColumn(change, (F.col(value) - F.coalesce(F.col(previous), F.lit(0))).cast("long"))
            .withColumn(ratio, rounded_ratio(F.col(value), F.col(previous), places)))


def ordinal_key(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Keys 1..n in ``order_col`` order, for small reference tables only.

    Uses one window partition; the lookup tables it serves hold one row per
    country.
    """
    w = Window.orderBy(F.col(order_col).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w).cast("long"))
