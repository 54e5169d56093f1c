"""Dropping lines that repeat across documents, by a sharded minimal perfect hash.

The lines that two or more documents hold are indexed in shards: a minimal
perfect hash gives each such line a slot in three arrays (a fingerprint, the
number of documents, the first document).  The hashes of each document's lines
go to the shards, probe the arrays there, and only those of the lines to drop
come back to the texts.  More lines make more shards, never larger ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices
from eventsignals.llm.storage import stored

#: Code points a line must have, without surrounding white space, to count as repeated.
MIN_LINE_CHARS = 10
#: Lines asked for in one shard of the index, on average.
SHARD_LINES = 1 << 14
_SPACE = b" \t\n\v\f\r"


def _mixed(first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    """A fresh 64-bit hash of each key for every level."""
    step = np.uint64((level + 1) * 0xD1B54A32D192ED03 % (1 << 64))
    x = first ^ (second * np.uint64(0x9E3779B97F4A7C15) + step)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class PerfectHash:
    """Maps each of n known keys to its own number below n; other keys to any number, or to none.

    Each level is a bit table in which every key that no other key collides
    with sets its bit; the colliding ones go on to the next level.  A key's
    number is the count of bits set before its own.
    """

    sizes: list[int]
    words: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        made, before = cls([], [], []), 0
        while len(first):
            size = -(-2 * len(first) // 64) * 64
            at = (_mixed(first, second, len(made.sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            words = np.packbits(bits, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            made.sizes.append(size)
            made.words.append(words)
            made.ranks.append(before + np.cumsum(counts) - counts)
            before += int(alone.sum())
            first, second = first[~alone], second[~alone]
        return made

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for a key that no level knows."""
        found = np.full(len(first), -1, np.int64)
        left = np.arange(len(first))
        for level, size in enumerate(self.sizes):
            at = _mixed(first[left], second[left], level) % np.uint64(size)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            own = self.words[level][word]
            hit = (own >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(own & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[level][word] + lower)[hit]
            left = left[~hit]
        return found


@dataclass
class LineShard:
    """The repeated lines of one shard: a perfect hash and the arrays it indexes."""

    slots: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    first_document: np.ndarray

    @classmethod
    def build(cls, first, second, documents, first_document) -> LineShard:
        slots = PerfectHash.build(first, second)
        order = np.argsort(slots.numbers(first, second))
        return cls(slots, second[order], documents[order].astype(np.uint32), first_document[order])

    def first_documents(self, first: np.ndarray, second: np.ndarray, absent: int) -> np.ndarray:
        """The smallest id among the documents that hold each line; ``absent`` for lines not repeated."""
        slot = self.slots.numbers(first, second)
        known = slot >= 0
        known[known] = self.fingerprints[slot[known]] == second[known]
        out = np.full(len(first), absent, np.int64)
        out[known] = self.first_document[slot[known]]
        return out


def line_keys(text: bytes, min_chars: int = MIN_LINE_CHARS) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's lines, the positions of those long enough, and their 128-bit hashes in two columns."""
    lines = text.split(b"\n")
    at, digests = [], []
    for n, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(_SPACE).lower()
            if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars:
                at.append(n)
                digests.append(xxhash.xxh3_128_digest(key))
    return lines, np.array(at, np.int64), np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def held_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``(h1, h2, id, documents, settled)``: the line keys of all texts, gathered slice by slice.

    Of the documents handled together, the one with the smallest id asks for
    each key, with the number of them that hold it; for the others the question
    is settled, as an earlier document has the line.  So a line found everywhere
    asks once for each slice of texts, not for each document.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [line_keys(text, min_chars)[2] for text in part.column("text").to_pylist()]
            keys = np.concatenate(found)
            ids = np.repeat(part.column("id").to_numpy(), [len(own) for own in found])
            order = np.lexsort((ids, keys[:, 1], keys[:, 0]))
            keys, ids = keys[order], ids[order]
            new_key = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[:len(ids)]
            holder = np.flatnonzero(new_key | np.append(True, ids[1:] != ids[:-1])[:len(ids)])
            first = new_key[holder]
            documents = np.diff(np.append(np.flatnonzero(first), len(first)))
            counts = np.ones(len(first), np.int64)
            counts[first] = documents
            both = keys[holder].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(ids[holder]), pa.array(counts), pa.array(~first)],
                ["h1", "h2", "id", "documents", "settled"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where("id is not null and text is not null") \
        .mapInArrow(run, "h1 long, h2 long, id long, documents long, settled boolean")


def later_holders(held: DataFrame, shard_lines: int = SHARD_LINES) -> DataFrame:
    """``(id, h1)`` for every line that a document with a smaller id holds as well.

    Lines are dealt to shards by hash.  The task of a shard indexes the lines
    that repeat and answers all documents that ask for a line of that shard.
    """
    asked = held.where("not settled")
    shards = max(1, -(-asked.count() // shard_lines))
    asked = asked.withColumn("shard", F.pmod("h1", F.lit(shards))).repartition("shard")
    repeated = asked.groupBy("shard", "h1", "h2").agg(
        F.sum("documents").alias("documents"), F.min("id").alias("first_id")) \
        .where("documents > 1")

    def answer(questions: pa.Table, lines: pa.Table) -> pa.Table:
        column = lambda table, name: table.column(name).to_numpy()
        hashes = lambda table: (column(table, name).view(np.uint64) for name in ("h1", "h2"))
        index = LineShard.build(*hashes(lines), column(lines, "documents"), column(lines, "first_id"))
        ids = column(questions, "id")
        later = index.first_documents(*hashes(questions), np.iinfo(np.int64).max) < ids
        return pa.table({"id": ids[later], "h1": column(questions, "h1")[later]})

    answers = asked.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(answer, "id long, h1 long")
    return held.where("settled").select("id", "h1").unionByName(answers)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_LINE_CHARS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Drop each line that a document with a smaller id also holds.

    Lines are compared without surrounding ASCII white space and with A-Z in
    lower case; keys under ``min_chars`` code points always stay.  The first
    document of a repeated line keeps all its copies of it.  Returns all
    columns, the text replaced by its remaining lines, and ``n_lines`` and
    ``n_dropped`` (which replace columns of these names).

    A null or empty text is one empty line; a row with a null id is compared
    with nothing and stays whole; rows that share an id count as one document.
    """
    held = stored(held_lines(docs, id_col, text_col, min_chars), "held_lines")
    gone = later_holders(held, shard_lines).groupBy("id").agg(F.collect_list("h1").alias("gone"))
    texts = docs.withColumn(text_col, F.coalesce(text_col, F.lit(""))) \
        .withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_dropped", F.lit(0).cast("long"))
    # Rows without an id are spread by their text; what they meet in the join is not applied to them.
    id_or_hash = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))
    joined = texts.select(id_or_hash.alias("id"), F.struct("*").alias("row")).join(gone, "id", "left").select("row", "gone")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays([*row.flatten(), batch.column("gone")],
                                             [*(field.name for field in row.type), f"{id_col}, {text_col}"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(rows(batches), text_col):
            texts, totals, dropped = [], [], []
            for doc, text, gone in zip(part.column(id_col).to_pylist(), part.column(text_col).to_pylist(), part.columns[-1]):
                text, lost = text.encode(), ()
                totals.append(text.count(b"\n") + 1)
                if doc is not None and gone.is_valid:
                    lines, at, keys = line_keys(text, min_chars)
                    lost = set(at[np.isin(keys[:, 0].view(np.int64), gone.values.to_numpy())].tolist())
                    text = b"\n".join([line for n, line in enumerate(lines) if n not in lost])
                texts.append(text)
                dropped.append(len(lost))
            fresh = {text_col: pa.array(texts, pa.binary()).cast(part.schema.field(text_col).type),
                     "n_lines": pa.array(totals, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            names = part.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [fresh[name] if name in fresh else column for name, column in zip(names, part.columns)], names)

    return joined.mapInArrow(run, texts.schema)
