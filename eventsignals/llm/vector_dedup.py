"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random directions, and each projection is
cut into steps of a fixed width.  Several projections together name a bucket
of a table; close vectors share a bucket in at least one of several tables.
The cosine of all pairs in a bucket is then taken in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsignals.llm.buckets import comparison_units, meet, spanning_links
from eventsignals.llm.components import connected_components
from eventsignals.llm.storage import stored

MIN_COSINE = 0.98
#: With these, two vectors at a cosine of 0.98 (0.2 apart) share a step of one
#: projection with probability 0.92, a bucket with 0.37, and at least one of
#: the buckets with 0.999; unrelated vectors share a bucket with 0.0002.
STEP = 2.0
PROJECTIONS = 12
TABLES = 16
#: Vectors in one block of a large bucket.
BLOCK_ROWS = 256


@cache
def _directions(size: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([size, projections, tables])
    return (rng.normal(size=(size, tables * projections)), rng.uniform(0, 1, tables * projections),
            rng.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1)


def bucket_keys(vectors: np.ndarray, step: float = STEP, projections: int = PROJECTIONS,
                tables: int = TABLES) -> np.ndarray:
    """The bucket of each normalised vector in each table, as hashed longs."""
    directions, offsets, mix = _directions(vectors.shape[1], projections, tables)
    steps = np.floor(vectors @ directions / step + offsets).astype(np.int64)
    with np.errstate(over="ignore"):
        return (steps.reshape(len(vectors), tables, projections) * mix).sum(axis=2)


def with_buckets(vectors: DataFrame) -> DataFrame:
    """Normalise ``vector`` and add its ``buckets``, one per table; vectors without a direction are left out."""
    names = [name for name in vectors.columns if name != "vector"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x, np.float64) for x in batch.column("vector").to_pylist()]
            for size in {len(x) for x in rows} - {0}:
                own = np.array([n for n, x in enumerate(rows) if len(x) == size])
                data = np.stack([rows[n] for n in own])
                data /= np.abs(data).max(axis=1, keepdims=True)
                data /= np.linalg.norm(data, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(names).take(pa.array(own)).columns, pa.array(list(data), pa.list_(pa.float64())),
                     pa.array(list(bucket_keys(data)), pa.list_(pa.int64()))], [*names, "vector", "buckets"])

    schema = T.StructType([*(vectors.schema[name] for name in names),
                           T.StructField("vector", T.ArrayType(T.DoubleType())),
                           T.StructField("buckets", T.ArrayType(T.LongType()))])
    return vectors.select(*names, "vector").mapInArrow(run, schema)


def vector_links(placed: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare what shares a bucket: ``(item, links, other)``.

    ``placed`` has ``item``, ``label``, ``copies``, ``vector`` and ``buckets``.
    The ``links`` of an item, each weighing the copies of the linked one, add
    up over its rows: a pair counts only in the first table where it meets.
    The pairs ``(item, other)`` connect what is linked, without naming all pairs.
    """
    # Vectors of different lengths have no cosine, so each length has buckets of its own.
    members = placed.select("item", "label", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    keys = ["label", "size", "table", "bucket"]
    units = comparison_units(members, keys, "item", block_rows) \
        .join(placed.select("item", "copies", "vector", "buckets"), "item") \
        .groupBy(*keys, "block_a", "block_b") \
        .agg(F.collect_list(F.struct("item", "copies", "in_b", "vector", "buckets")).alias("members")) \
        .select("table", (F.col("block_a") != F.col("block_b")).alias("two_blocks"), "members")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            column = lambda name: members.values.field(name)
            item, copies = column("item").to_numpy(), column("copies").to_numpy()
            in_b = column("in_b").to_numpy(zero_copy_only=False)
            vectors, at = column("vector").values.to_numpy(), column("vector").offsets.to_numpy()
            buckets = column("buckets").values.to_numpy().reshape(len(item), -1)
            out: list[tuple[int, int, int | None]] = []
            offsets = members.offsets.to_numpy().tolist()
            for a, b, table, two in zip(offsets[:-1], offsets[1:], batch.column("table").to_pylist(),
                                        batch.column("two_blocks").to_pylist()):
                if b - a < 2:
                    continue
                own = vectors[at[a]:at[b]].reshape(b - a, -1)
                linked = (own @ own.T >= min_cosine) & meet(in_b[a:b], two)
                if not linked.any():
                    continue
                for earlier in range(table):
                    linked &= buckets[a:b, earlier, None] != buckets[None, a:b, earlier]
                other = dict(spanning_links(linked))
                counts = linked @ copies[a:b]
                out += [(int(item[a + n]), int(counts[n]), int(item[a + other[n]]) if n in other else None)
                        for n in np.flatnonzero(counts).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in out], pa.int64()) for n in range(3)], ["item", "links", "other"])

    return units.mapInArrow(run, "item long, links long, other long")


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", min_cosine: float = MIN_COSINE,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of equal label and a cosine of ``min_cosine`` or more, and group what is linked.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is the row's own id).  Equal vectors of a label are compared
    once for all of them.  Rows with a null id or label, and vectors that are
    null, empty, zero or hold null or non-finite components, link with
    nothing; nor do vectors of different lengths.  Rows that share an id are
    looked at one by one.
    """
    # Adding 0.0 turns a negative zero into a plain one, so that equal vectors have equal bits.
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + 0.0)
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector")) \
        .withColumn("item", F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & sound,
                                   F.xxhash64("label", "vector")))
    distinct = rows.where("item is not null").groupBy("item", "label", "vector").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    placed = stored(with_buckets(distinct), "vector_buckets")
    links = stored(vector_links(placed, min_cosine, block_rows), "vector_links")
    groups = connected_components(links, "item", "other").withColumnRenamed("node", "item")
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    items = stored(placed.select("item", "first_id", "copies").join(groups, "item", "left").join(counts, "item", "left")
                   .select("item", "first_id", F.coalesce("component", "item").alias("component"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_groups")
    names = items.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = items.join(names, "component").select("item", "n_links", "component_id")
    return rows.select("id", "item").join(found, "item", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
