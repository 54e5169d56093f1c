"""A hash tree over a dataset: one root for all rows, and a proof for each.

Rows of a group are leaves in the order of their ids; every run of ``FANOUT``
nodes is hashed into one, until one is left.  The groups' roots, in the order of
the groups, are the leaves of the tree above them.

Rows are split into aligned blocks of a power of the fanout, each hashed by one
task.  Then blocks exchange the hashes of the subtrees they lie in, as in a
butterfly network: in round r, a block hears from one block in each of the
neighbouring subtrees of FANOUT^r blocks, hashes what it heard, and keeps the
others' hashes as the next step of its own proof.  After the last round every
block knows the root and its proof, without a way back down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventsignals.llm.storage import stored
from eventsignals.operators.ranking import ordinal_within

#: Nodes hashed into one.
FANOUT = 8
#: Levels hashed within a block of 8^4 leaves, which one task handles.
BLOCK_LEVELS = 4
#: One step of a proof: the hashes to the left and right of the node, joined.
PROOF = "array<struct<before: string, after: string>>"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as ``length:value`` in UTF-8 bytes, or ``-`` when null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def proof_text(proof: Column) -> Column:
    """All hashes of a proof, from the leaf up and from left to right, joined."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _run_hash(run: str) -> str:
    return sha256(run.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    """The joined runs of every level, from the leaves up; the last entry holds the root alone."""
    levels = []
    while len(nodes) > 1:
        levels.append(["".join(nodes[n:n + FANOUT]) for n in range(0, len(nodes), FANOUT)])
        nodes = [_run_hash(run) for run in levels[-1]]
    return [*levels, nodes]


def _block_root(key: tuple, rows: pa.Table) -> pa.Table:
    levels = _levels(rows.sort_by("_place").column("_node").to_pylist())
    return pa.table({"_group": [key[0].as_py()], "_block": [key[1].as_py()], "_root": levels[-1],
                     "_depth": pa.array([len(levels) - 1], pa.int32())})


def _exchange(blocks: DataFrame, subtree: int) -> DataFrame:
    """One round: every block learns the hashes beside its subtree of ``subtree`` blocks.

    The last subtree of a group may be cut short; its last block then stands in for missing ones.
    """
    spread = subtree * FANOUT
    start = F.expr(f"_block div {spread} * {spread}")
    own = F.expr(f"_block div {subtree} % {FANOUT}")
    asked = blocks.where(F.col("_last") >= subtree).select(
        "_group", "_block", "_last", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("_child"), start.alias("_start"),
        own.alias("_own")).where(F.col("_start") + F.col("_child") * subtree <= F.col("_last"))
    partner = F.least(F.col("_block") + (F.col("_child") - F.col("_own")) * subtree, F.col("_last"))
    answers = asked.withColumn("_partner", partner).join(
        blocks.select("_group", F.col("_block").alias("_partner"), "_root"), ["_group", "_partner"])
    heard = answers.groupBy("_group", "_block", "_own").agg(
        F.array_sort(F.collect_list(F.struct("_child", "_root"))).alias("_heard"))
    side = lambda keep: F.array_join(F.transform(F.filter("_heard", keep), lambda x: x["_root"]), "")
    heard = heard.select("_group", "_block", side(lambda x: x["_child"] < F.col("_own")).alias("before"),
                         side(lambda x: x["_child"] > F.col("_own")).alias("after"))
    grown = blocks.join(heard, ["_group", "_block"], "left")
    step = F.struct("before", "after")
    return grown.select(
        "_group", "_block", "_last",
        F.when(F.col("before").isNull(), F.col("_root"))
        .otherwise(F.sha2(F.concat("before", "_root", "after"), 256)).alias("_root"),
        F.when(F.col("before").isNull(), F.col("_proof"))
        .otherwise(F.concat("_proof", F.array(step))).alias("_proof"))


def _block_proofs(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Of every block: the root of its group, and the proof that leads there from the block."""
    roots = stored(leaves.select("_group", "_block", "_place", "_node").groupBy("_group", "_block").applyInArrow(
        _block_root, "_group string, _block long, _root string, _depth int"), "tree_blocks")
    last = roots.groupBy("_group").agg(F.max("_block").alias("_last"))
    # A short last block is hashed on alone until it is as high as the others.
    alone = F.when(F.col("_last") > 0, F.array_repeat(
        F.struct(F.lit("").alias("before"), F.lit("").alias("after")), block_levels - F.col("_depth"))
    ).otherwise(F.array().cast(PROOF))
    blocks = stored(roots.join(last, "_group").withColumn("_proof", alone).withColumn(
        "_root", fold(F.col("_root"), F.col("_proof"))).drop("_depth"), "tree_blocks")
    subtree, most = 1, blocks.agg(F.max("_last")).first()[0] or 0
    while subtree <= most:
        blocks = stored(_exchange(blocks, subtree), "tree_blocks")
        subtree *= FANOUT
    return blocks


def _with_proofs(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add to every leaf its whole proof; ``blocks`` holds what follows after the leaf's block."""
    added = [name for name in blocks.columns if name not in ("_group", "_block", "_proof")]
    schema = StructType(leaves.schema.fields + [blocks.schema[name] for name in [*added, "_proof"]])

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, above = rows.sort_by("_place"), block.column("_proof")[0].as_py()
        levels = _levels(rows.column("_node").to_pylist())[:-1]
        before, after = [], []
        for leaf in range(rows.num_rows):
            for runs in levels:
                leaf, at = divmod(leaf, FANOUT)
                before.append(runs[leaf][:64 * at])
                after.append(runs[leaf][64 * at + 64:])
            for step in above:
                before.append(step["before"])
                after.append(step["after"])
        for name in added:
            rows = rows.append_column(name, pa.array(block.column(name).to_pylist() * rows.num_rows, pa.string()))
        ends = np.arange(rows.num_rows + 1, dtype=np.int32) * (len(levels) + len(above))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        return rows.append_column("_proof", pa.ListArray.from_arrays(pa.array(ends), steps))

    keys = ["_group", "_block"]
    return leaves.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(run, schema)


def _in_blocks(rows: DataFrame, order: Sequence[Column], block_levels: int) -> DataFrame:
    placed = ordinal_within(rows, ["_group"], order, "_place")
    return stored(placed.withColumn("_place", F.col("_place") - 1).withColumn(
        "_block", F.expr(f"_place div {FANOUT ** block_levels}")), "tree_leaves")


def hash_tree(rows: DataFrame, leaf_col: str, group_col: str, order_col: str,
              block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold a leaf hash each.

    Groups are ordered by the bytes of their name, a null group first; rows of a
    group by ``order_col``, nulls first, then by leaf.  ``fold`` recomputes the
    root from a leaf and its proof.  Keep ``rows`` narrow, as they are sorted and
    moved twice.  Columns of these three names, if there are any, are replaced.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = _in_blocks(
        stored(rows.select(*kept, named.alias("_group"), F.col(leaf_col).alias("_node")), "tree_rows"),
        [F.col(order_col).asc_nulls_first(), F.col(leaf_col)], block_levels)
    blocks = _block_proofs(leaves, block_levels)

    groups = _in_blocks(blocks.where("_block = 0").select(
        F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_root").alias("_node")),
        [F.col("_name")], block_levels)
    tops = _with_proofs(groups, _block_proofs(groups, block_levels).drop("_last").withColumnRenamed("_root", "root"))
    tops = tops.select(F.col("_name").alias("_group"), "root", F.col("_proof").alias("_above"))
    above = blocks.join(tops, "_group").select(
        "_group", "_block", F.col("_root").alias("subroot"), "root", F.concat("_proof", "_above").alias("_proof"))
    return _with_proofs(leaves, above).select(*kept, "subroot", "root", F.col("_proof").alias("proof"))
