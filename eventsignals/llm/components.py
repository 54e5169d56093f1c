"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.storage import stored


def connected_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node that has a link; both are long.

    ``component`` is the smallest node reachable.  In each round every node
    picks the neighbour (or itself) that comes first in a fixed hashed order,
    and links are redrawn between the picked nodes.  A star collapses in two
    rounds and a chain shrinks by a constant factor a round, so the number of
    rounds grows with the logarithm of the links.  Nothing but the question
    whether links are left reaches the driver.

    Self-links, repeated links and links with a null end count for nothing; an
    empty table gives an empty result.
    """
    both_set = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    open_links = stored(
        links.select(F.col(left).cast("long").alias("src"), F.col(right).cast("long").alias("dst"))
        .where(both_set).distinct(), "links")
    rounds: list[DataFrame] = []
    while not rounds or not open_links.isEmpty():
        both_ways = open_links.union(open_links.select("dst", "src"))
        first = both_ways.groupBy("src").agg(
            F.min(F.xxhash64("dst")).alias("order"),
            F.min_by("dst", F.xxhash64("dst")).alias("first"))
        heads = stored(first.select(
            F.col("src").alias("node"),
            F.when(F.col("order") < F.xxhash64("src"), F.col("first"))
            .otherwise(F.col("src")).alias("head")), "heads")
        rounds.append(heads)
        open_links = stored(
            open_links
            .join(heads.select(F.col("node").alias("src"), F.col("head").alias("src_head")), "src")
            .join(heads.select(F.col("node").alias("dst"), F.col("head").alias("dst_head")), "dst")
            .select(F.col("src_head").alias("src"), F.col("dst_head").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct(), "links")

    labels = rounds[0]
    for heads in rounds[1:]:
        labels = labels.join(
            heads.select(F.col("node").alias("head"), F.col("head").alias("next")), "head", "left"
        ).select("node", F.coalesce("next", "head").alias("head"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(smallest, "head").select("node", "component")
