"""Comparing the members of hash buckets in units of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_units(members: DataFrame, keys: Sequence[str], item: str, block_rows: int,
                     worth_it: Column | None = None) -> DataFrame:
    """Spread each bucket's members over units of about two blocks at most.

    ``members`` has one row per bucket (``keys``) and ``item``.  Buckets of one
    member are dropped, and those for which ``worth_it``, an aggregate over
    the bucket, is false.  A bucket of up to ``block_rows`` members is one
    unit.  A larger one is dealt into blocks by the hash of ``item``, and
    every pair of blocks is a unit, so every pair of members still meets
    while no task holds more than two blocks.

    Adds ``block_a`` and ``block_b`` (the unit) and ``in_b``: in a unit of two
    blocks only members that differ in ``in_b`` are to be compared, as pairs
    within a block meet in that block's own unit.
    """
    sizes = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("members"), (worth_it if worth_it is not None else F.lit(True)).alias("worth_it"))
    sizes = sizes.where((F.col("members") > 1) & F.col("worth_it")).select(
        *keys, F.ceil(F.col("members") / block_rows).cast("int").alias("blocks"))
    # Members often come from an explode, whose size Spark underestimates; sorting
    # and merging keeps it from broadcasting them.
    dealt = members.hint("merge").join(sizes, list(keys)).withColumn(
        "own", F.pmod(F.xxhash64(item, F.lit(1)), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block_a", F.least("own", "other"))
            .withColumn("block_b", F.greatest("own", "other"))
            .withColumn("in_b", F.col("own") > F.col("other"))
            .drop("own", "other", "blocks"))


def meet(in_b: np.ndarray, two_blocks: bool) -> np.ndarray:
    """Which pairs of a unit's members are to be compared, as a square table."""
    if two_blocks:
        return in_b[:, None] != in_b[None, :]
    return ~np.eye(len(in_b), dtype=bool)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect what ``linked`` (square, symmetric) connects, one per member at most."""
    n = len(linked)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        if np.array_equal(lower, label):
            break
        label = lower
    for member in np.flatnonzero(label != np.arange(n)):
        yield int(member), int(label[member])
