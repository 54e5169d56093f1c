"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is filed under each of its four 16-bit segments.  Two codes that
differ in at most 4r + 3 bits differ in at most r bits in one segment, so a
search that looks up all segment values within r bits has seen every code up
to that distance.  The radius grows until each query has its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.llm.storage import stored

SEGMENTS = 4
SEGMENT_BITS = 16


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """``(id, code)``: on which side of 64 random planes each vector lies, as a signed long.

    The code is null for vectors that are null, empty, zero or hold null or
    non-finite components.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes: list[int | None] = []
            for vector in batch.column("vector").to_pylist():
                data = np.array(vector or [], np.float64)
                if not len(data) or not np.isfinite(data).all() or not data.any():
                    codes.append(None)
                    continue
                if len(data) not in planes:
                    planes[len(data)] = np.random.default_rng([seed, len(data)]).normal(size=(64, len(data)))
                sides = planes[len(data)] @ data > 0
                codes.append(int(np.packbits(sides, bitorder="little").view("<i8")[0]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], ["id", "code"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")) \
        .mapInArrow(run, f"id {id_type}, code long")


def _segment(code: str, number: int | str) -> str:
    return f"(shiftrightunsigned({code}, {SEGMENT_BITS} * {number}) & 65535L)"


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest codes of each query by Hamming distance, ties by id.

    Both tables have ``id`` and ``code``.  Returns ``query_id``, ``rank`` (from
    1), ``id`` and ``distance``; a row with the query's own id is not its
    neighbour.  Equal codes are searched once, and filed once with their
    smallest ids.  Rows with a null id or code find nothing and are not found.
    With fewer than ``k`` other rows, all of them are returned.
    """
    need = k + 1  # one may be the query itself
    usable = F.col("id").isNotNull() & F.col("code").isNotNull()
    order = Window.partitionBy("code").orderBy("id")
    members = stored(codes.where(usable).select("id", "code").distinct()
                     .withColumn("place", F.row_number().over(order)).where(F.col("place") <= need), "code_members")
    filed = stored(members.groupBy("code").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("ids")), "codes")
    asked = stored(queries.where(usable).select("id", "code").distinct(), "code_queries")
    table = filed.select("code", "first_id", "ids", F.posexplode(F.expr(
        f"array({', '.join(_segment('code', n) for n in range(SEGMENTS))})")).alias("segment", "value"))
    total = filed.agg(F.sum("ids")).first()[0] or 0

    waiting = stored(asked.select(F.col("code").alias("query")).distinct(), "code_search")
    shells: list[DataFrame] = []
    radius = 0
    while radius <= SEGMENT_BITS and not waiting.isEmpty():
        # Every code whose distance is in this round's shell shows up in the
        # first segment that is within the radius, and counts only there.
        flips = ", ".join(str(x) for x in range(1 << SEGMENT_BITS) if x.bit_count() <= radius)
        looked_up = waiting.select("query", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment")) \
            .select("query", "segment", F.explode(F.expr(f"array({flips})")).alias("flip")) \
            .select("query", "segment", F.expr(f"{_segment('query', 'segment')} ^ flip").alias("value"))
        differ = "(query ^ code)"
        first = " ".join(f"when bit_count({_segment(differ, n)}) <= {radius} then {n}" for n in range(SEGMENTS))
        distance = F.expr(f"bit_count({differ})")
        # Spark can't see how many rows the flips make of few queries, and would
        # broadcast them all; so the join is to sort and merge.
        found = looked_up.hint("merge").join(table, ["segment", "value"]) \
            .where(distance.between(SEGMENTS * radius, SEGMENTS * radius + SEGMENTS - 1)) \
            .where(F.expr(f"segment = case {first} end")) \
            .select("query", "code", "first_id", "ids", distance.alias("distance"))
        nearest = Window.partitionBy("query").orderBy("distance", "first_id")
        shells.append(stored(found.withColumn("place", F.row_number().over(nearest))
                             .where(F.col("place") <= need).drop("place"), "code_shell"))
        so_far = shells[0]
        for shell in shells[1:]:
            so_far = so_far.union(shell)
        got = so_far.groupBy("query").agg(F.sum("ids").alias("got"))
        waiting = stored(waiting.join(got, "query", "left")
                         .where(F.coalesce("got", F.lit(0)) < min(need, total)).select("query"), "code_search")
        radius += 1
    if not shells:
        so_far = asked.select(F.col("code").alias("query"), "code", F.lit(0).alias("distance")).limit(0)
    near = so_far.join(members, "code").select("query", "distance", members["id"].alias("id"))
    ranked = Window.partitionBy("query_id").orderBy("distance", "id")
    return asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(near, "query") \
        .where(F.col("id") != F.col("query_id")).withColumn("rank", F.row_number().over(ranked)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
