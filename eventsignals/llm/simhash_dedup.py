"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Two fingerprints that differ in at most three bits
differ in at most one bit in one of their two 32-bit halves.  So each half is
a table; a fingerprint is filed there under its half and looked up under that
half with any one bit flipped.  Whatever meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices
from eventsignals.llm.buckets import comparison_units, meet, spanning_links
from eventsignals.llm.components import connected_components
from eventsignals.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints in one block of a large table entry.
BLOCK_ROWS = 512


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text, as an unsigned 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    bit is set if it is set in over half of the shingles' hashes, repeats
    included.  A text of fewer words is one shingle; one without words has
    the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())],
                      dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed long; a null text has no words."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = np.array([fingerprint(t or b"", shingle_words)
                               for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {id_type}, fingerprint long")


def _half_keys(half: str) -> str:
    """SQL for the entries of one half: filed under itself, looked up with a zero bit set.

    Of two halves one bit apart, the one with the zero finds the other.
    """
    zeros = f"filter(sequence(0, 31), i -> ({half} & shiftleft(1L, i)) = 0)"
    return (f"concat(array(struct({half} as value, true as filed)), "
            f"transform({zeros}, i -> struct({half} | shiftleft(1L, i) as value, false as filed)))")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values in ``fingerprint``.  Not every close pair
    is returned, but every two that are close are connected.  Distances up to
    three are covered by the two tables; larger ones are refused.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two tables with one flipped bit cover distances from 0 to 3")
    low, high = "(fingerprint & 4294967295L)", "shiftrightunsigned(fingerprint, 32)"
    entries = prints.select("fingerprint", F.explode(F.expr(
        f"array(struct(0 as half, {_half_keys(low)} as entries), "
        f"struct(1 as half, {_half_keys(high)} as entries))")).alias("t")) \
        .select("fingerprint", "t.half", F.explode("t.entries").alias("e")) \
        .select("fingerprint", "half", "e.value", "e.filed")
    units = comparison_units(entries, ["half", "value"], "fingerprint", block_rows,
                             worth_it=F.max("filed"))
    grouped = units.groupBy("half", "value", "block_a", "block_b").agg(
        F.collect_list(F.struct("fingerprint", "in_b")).alias("members")) \
        .where(F.size("members") > 1) \
        .select((F.col("block_a") != F.col("block_b")).alias("two_blocks"), "members")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = members.offsets.to_numpy()
            prints_all = members.values.field("fingerprint").to_numpy().view(np.uint64)
            in_b = members.values.field("in_b").to_numpy(zero_copy_only=False)
            src, dst = [], []
            for a, b, two in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                 batch.column("two_blocks").to_pylist()):
                own = prints_all[a:b]
                near = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_distance
                for i, j in spanning_links(near & meet(in_b[a:b], two)):
                    src.append(own[i])
                    dst.append(own[j])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (src, dst)], ["src", "dst"])

    return grouped.mapInArrow(run, "src long, dst long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id`` (the smallest id of the group, the document's own if it is
    alone), one row per input row.  Documents of equal fingerprint are compared
    once for all of them, so copies cost nothing beyond their own fingerprint.
    Null and blank texts share the fingerprint zero; a row with a null id is
    grouped like any other but never names a group that has an id.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance)) \
        .withColumnRenamed("node", "fingerprint")
    labelled = stored(distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "groups")
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
