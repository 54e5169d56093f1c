"""Removing passages that repeat across documents, with a count-min prefilter.

Every run of so many consecutive words is a window.  A first pass counts
windows in one count-min sketch per task and merges them; as counts only come
out too high, a window estimated to occur once does occur once.  A second pass
sends just the windows estimated repeated through an exact grouping.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices

WINDOW_WORDS = 13
#: Rows of the sketch, and the counters of each as a power of two.  A counter
#: takes two bits, as it stops at two; so these make 128 MB.  A corpus with many
#: more distinct windows than counters lets more of them into the second pass.
SKETCH_ROWS = 2
SKETCH_BITS = 28
_BLOCK_BYTES = 1 << 20
#: Bits of a text's hash that tell rows apart; a negative key holds all of them.
_SHORT_KEY = (1 << 15) - 1
_LONG_KEY = np.int64(-1 << 63)


def window_hashes(words: list[bytes], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every window of ``words``, in order."""
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    plain = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    made = []
    for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        # Sums over 1, 2, 4 ... words, of which those that make up the window are added.
        total, done, sums, length = np.zeros(count, np.uint64), 0, plain, 1
        while True:
            if window & length:
                total += sums[done:done + count] * np.uint64(pow(base, done, 1 << 64))
                done += length
            if 2 * length > window:
                break
            sums = sums[:-length] + sums[length:] * np.uint64(pow(base, length, 1 << 64))
            length *= 2
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        made.append(total ^ (total >> np.uint64(32)))
    return made[0], made[1]


def id_hashes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every id, to count ids beside windows."""
    mixed = ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed, (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


class RepeatSketch:
    """A count-min sketch whose counters tell none, one, and two or more."""

    def __init__(self, rows: int, bits: int, data: np.ndarray | list | None = None):
        self.rows, self.bits = rows, bits
        # For each row of counters: a bit for "seen", then a bit for "seen again".
        self.data = data if data is not None else np.zeros((rows, 2, 1 << (bits - 3)), np.uint8)

    def _places(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for row in range(self.rows):
            yield row, (first + np.uint64(row) * second) >> np.uint64(64 - self.bits)

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        for row, places in self._places(first, second):
            places = np.sort(places)
            new = np.concatenate(([True], places[1:] != places[:-1]))
            repeated = np.concatenate((new[1:], [True])) < True
            byte, bit = (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)
            again = repeated | ((self.data[row, 0][byte] & bit) > 0)
            np.bitwise_or.at(self.data[row, 1], byte[again], bit[again])
            np.bitwise_or.at(self.data[row, 0], byte[new], bit[new])

    def packed_repeats(self) -> list[bytes]:
        """What ``repeated`` needs, compressed, by row."""
        return [pa.compress(np.ascontiguousarray(row[1]), "zstd", asbytes=True) for row in self.data]

    @classmethod
    def unpacked(cls, bits: int, packed: list[bytes]) -> RepeatSketch:
        rows = [np.frombuffer(pa.decompress(row, 1 << (bits - 3), "zstd", asbytes=True), np.uint8) for row in packed]
        return cls(len(rows), bits, [(None, row) for row in rows])

    def repeated(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which windows may have been added twice or more."""
        out = np.ones(len(first), bool)
        for row, places in self._places(first, second):
            bits = self.data[row][1][(places >> np.uint64(3)).astype(np.int64)]
            out &= (bits >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def _merge(into: np.ndarray, other: np.ndarray) -> None:
    """Add the counters of one block (seen, seen again) to another's."""
    into[1] |= other[1] | (into[0] & other[0])
    into[0] |= other[0]


def window_sketch(texts: DataFrame, window: int = WINDOW_WORDS, rows: int = SKETCH_ROWS,
                  bits: int = SKETCH_BITS) -> RepeatSketch:
    """Count all windows of the ``text`` column (binary), and each ``id``, in one merged sketch of fixed size.

    Each core of the cluster fills one sketch, so that fewer have to be merged.
    """
    block = min(_BLOCK_BYTES, 1 << (bits - 3))
    blocks = (1 << (bits - 3)) // block

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = RepeatSketch(rows, bits)
        for part in text_slices(batches):
            hashes = [window_hashes(text.split(), window) for text in part.column("text").to_pylist()]
            sketch.add(*(np.concatenate(x) for x in zip(id_hashes(part.column("id").to_numpy()), *hashes)))
        for number in range(rows * blocks):
            row, at = divmod(number, blocks)
            own = np.ascontiguousarray(sketch.data[row, :, at * block:(at + 1) * block])
            if own.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([pa.compress(own.tobytes(), "zstd", asbytes=True)])],
                    ["block", "counters"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, packed in zip(batch.column("block").to_pylist(), batch.column("counters")):
                data = pa.decompress(packed.as_buffer(), 2 * block, "zstd", asbytes=True)
                other = np.frombuffer(data, np.uint8).reshape(2, block)
                if number in merged:
                    _merge(merged[number], other)
                else:
                    merged[number] = other.copy()
        for number, own in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([pa.compress(own.tobytes(), "zstd", asbytes=True)])],
                ["block", "counters"])

    schema = "block long, counters binary"
    by_core = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    merged = by_core.mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema)
    sketch = RepeatSketch(rows, bits)
    for found in merged.toLocalIterator():
        row, at = divmod(found.block, blocks)
        data = pa.decompress(bytes(found.counters), 2 * block, "zstd", asbytes=True)
        sketch.data[row, :, at * block:(at + 1) * block] = np.frombuffer(data, np.uint8).reshape(2, block)
    return sketch


def _repeated_windows(texts: DataFrame, sketch: RepeatSketch, window: int) -> DataFrame:
    """``(h1, h2, id, text_key, start, count, settled)``: windows that a smaller id may hold as well.

    Of the documents handled together only the one with the smallest id sends a
    window on; for the others the question is settled.  So a passage found
    everywhere sends one row for each slice of texts, not for each document.
    The 80 bits of ``h1`` and ``h2`` stand for the words of a window.  ``text_key``
    holds the whole hash of the text only where the id may occur again.
    """
    spark = texts.sparkSession
    bits = sketch.bits
    sent = spark.sparkContext.broadcast(sketch.packed_repeats())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RepeatSketch.unpacked(bits, sent.value)
        for part in text_slices(batches):
            hashes = [window_hashes(text.split(), window) for text in part.column("text").to_pylist()]
            first, second = (np.concatenate(x) for x in zip(*hashes))
            sizes = [len(x[0]) for x in hashes]
            doc = np.repeat(np.arange(len(sizes)), sizes)
            start = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            maybe = own.repeated(first, second)
            first, second, doc, start = first[maybe], second[maybe], doc[maybe], start[maybe]
            row_ids = part.column("id").to_numpy()
            text_key = part.column("text_key").to_numpy()
            text_key = np.where(own.repeated(*id_hashes(row_ids)), text_key | _LONG_KEY, text_key & _SHORT_KEY)
            ids = row_ids[doc]
            order = np.lexsort((ids, first))
            new = np.concatenate(([True], first[order[1:]] != first[order[:-1]]))[:len(order)]
            smallest = np.empty(len(order), np.int64)
            smallest[order] = ids[order[new]][np.cumsum(new) - 1] if len(order) else 0
            settled = ids > smallest
            # Settled windows in a row go on as one run.
            gone = np.flatnonzero(settled)
            run_start = np.concatenate(([True], (np.diff(gone) != 1) | (np.diff(start[gone]) != 1)
                                        | (np.diff(doc[gone]) != 0)))[:len(gone)]
            runs = gone[run_start]
            lengths = np.diff(np.concatenate((np.flatnonzero(run_start), [len(gone)])))
            rows = np.concatenate((np.flatnonzero(~settled), runs))
            count = np.concatenate((np.ones(len(rows) - len(runs), np.int64), lengths[:len(runs)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[rows].view(np.int64)), pa.array((second[rows] >> np.uint64(48)).astype(np.int16)),
                 pa.array(ids[rows]), pa.array(text_key[doc[rows]]),
                 pa.array(start[rows].astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(settled[rows])],
                ["h1", "h2", "id", "text_key", "start", "count", "settled"])

    return texts.mapInArrow(run, "h1 long, h2 short, id long, text_key long, start int, count int, settled boolean")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, rows: int = SKETCH_ROWS,
                             bits: int = SKETCH_BITS) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space.  Returns the id,
    ``n_words``, ``n_removed`` and ``text``, the words left joined by single
    spaces.  Windows are judged on the texts as they came in.  A null text has
    no words; a row with a null id is compared with nothing; rows that share an
    id do not take words from each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    named = texts.where("id is not null")
    windows = _repeated_windows(named, window_sketch(named.select("id", "text"), window, rows, bits), window)
    short_key = F.col("text_key").bitwiseAND(F.lit(_SHORT_KEY)).alias("short_key")
    smallest = F.min("id").over(Window.partitionBy("h1", "h2"))
    removed = windows.withColumn("smallest", smallest).where(F.col("settled") | (F.col("smallest") < F.col("id"))) \
        .groupBy("id", short_key).agg(
            F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"),
            F.collect_list(F.when(F.col("text_key") < 0, F.col("text_key"))).alias("text_keys"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            totals, gone, kept = [], [], []
            own_keys = part.column("text_key").to_numpy() | _LONG_KEY
            for text, own_key, starts, counts, text_keys in zip(
                    part.column("text").to_pylist(), own_keys, *(part.column(n) for n in ("starts", "counts", "text_keys"))):
                words = text.split()
                lost = 0
                if starts.is_valid:
                    start, count, keys = (x.values.to_numpy() for x in (starts, counts, text_keys))
                    if len(keys):
                        start, count = start[keys == own_key], count[keys == own_key]
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count + window - 1, -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    lost = int(covered.sum())
                    words_left = [word for word, out in zip(words, covered.tolist()) if not out]
                else:
                    words_left = words
                totals.append(len(words))
                gone.append(lost)
                kept.append(b" ".join(words_left))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])

    return texts.select("*", short_key).join(removed, ["id", "short_key"], "left").mapInArrow(
        run, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
