"""Spreading rows over shards that stand in racks and regions, by weighted hash draws.

At every level of the tree each child draws a number from the row's key and the
child's name, and the smallest draw wins; a child that weighs twice as much wins
twice as often.  Nothing is stored: the key and the tree alone decide.  When a
weight changes, only the draws of the subtrees that hold it change, so rows move
into or out of those subtrees (or within them) and nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventsignals.llm.storage import stored


@dataclass(frozen=True)
class Shard:
    """One shard, where it stands, and its share of the rows."""
    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, f"{self.region}/{self.rack}", f"{self.region}/{self.rack}/{self.number}"


def standard_tree(shards: int) -> list[Shard]:
    """Equal shards: eight in two regions of two racks each, every further one in a region of its own.

    As a further shard changes no existing region's weight, it takes rows from
    all the others and none moves between those.
    """
    return [Shard(n, f"region{n // 4 if n < 8 else n - 6}", f"rack{n // 2 % 2 if n < 8 else 0}") for n in range(shards)]


def _levels(tree: Sequence[Shard]) -> list[list[list[tuple[int, str, float]]]]:
    """For each level, and each node of it, the children: (index in the next level, name, weight)."""
    shards = [shard for shard in tree if shard.weight > 0]
    if not shards or len({shard.path for shard in shards}) < len(shards):
        raise ValueError("a tree needs shards of positive weight, each listed once")
    weights: list[dict[str, float]] = [{}, {}, {}]
    parents: dict[str, str] = {}
    for shard in shards:
        above = ""
        for level, name in enumerate(shard.path):
            weights[level][name] = weights[level].get(name, 0.0) + shard.weight
            parents[name] = above
            above = name
    levels, nodes = [], [""]
    for level in weights:
        index = {name: n for n, name in enumerate(level)}
        levels.append([[(index[name], name, weight) for name, weight in level.items() if parents[name] == node]
                       for node in nodes])
        nodes = list(level)
    numbers = {shard.path[-1]: shard.number for shard in shards}
    levels[-1] = [[(numbers[name], name, weight) for _, name, weight in children] for children in levels[-1]]
    return levels


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to.

    Shards of weight zero get nothing.  A null key draws by the names alone, so
    all null keys share a shard.
    """
    node = F.lit(0)
    for level in _levels(tree):
        children = F.array(*(F.array(*(
            F.struct(F.lit(number).alias("node"), F.lit(name).alias("name"), F.lit(weight).alias("weight"))
            for number, name, weight in group)) for group in level))

        def draw(child: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
            return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

        node = F.array_min(F.transform(F.get(children, node), draw))["node"]
    return node


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no promised order.

    Rows are not shuffled: each task numbers what it holds, the result is
    written once, and every task's rows are raised by what earlier tasks counted.
    ``group`` must hold integers without nulls; a task keeps one count per group.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            values = batch.column(group).to_numpy()
            order = np.argsort(values, kind="stable")
            found, first, counts = np.unique(values[order], return_index=True, return_counts=True)
            before = np.array([seen.get(value, 0) for value in found.tolist()], np.int64)
            place = np.empty(len(values), np.int64)
            place[order] = np.arange(len(values)) + np.repeat(before - first, counts)
            seen |= dict(zip(found.tolist(), (before + counts).tolist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(place), pa.array(np.full(len(values), task, np.int64))],
                [*batch.schema.names, name, "_task"])

    schema = StructType(df.schema.fields + StructType().add(name, LongType()).add("_task", LongType()).fields)
    numbered = stored(df.mapInArrow(run, schema), "numbered_rows")
    counts = numbered.groupBy("_task", group).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("_task", group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")),
                    "numbered_starts")
    return numbered.join(starts, ["_task", group]).withColumn(name, F.col(name) + F.col("_start")).select(
        *df.columns, name)


def assign_shards(docs: DataFrame, tree: Sequence[Shard], id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to the rows of ``docs``.

    The id decides the shard; rows that share an id share a shard, each with a
    slot of its own.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(id_col), tree))
    return number_within(placed, "shard", "slot")
