"""Phrases whose words occur together more often than apart, in every language of a corpus.

Texts are parsed into chunks that end wherever two neighbouring words hash to a
trigger.  Neighbouring chunks share these two words, so every phrase of up to
three words lies whole in some chunk, and no chunk is the beginning of another.
Copied text falls into the same chunks wherever it stands.  Phrases are counted
once in each distinct chunk, weighted by how often the chunk occurs; a phrase
counts where it starts before the shared words, so overlaps count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices
from eventsignals.llm.storage import stored
from eventsignals.operators.ranking import ordinal_within

#: Marks where a phrase cannot go on; words never hold it.
BREAK = "\n"
#: One in this many pairs of words ends a chunk.
CHUNK_WORDS = 32
#: Frequent pairs up to this number, about 100 MB, are sent to every executor; of more, three bytes each.
SENT_PAIRS = 4_000_000
#: Bits in a row of a set of pairs, and bits in the set for each pair.
ROW_BITS = 4096
PAIR_BITS = 24

_CUTS = b".,;:!?\n\v\f\r"
_SPLIT = bytes.maketrans(_CUTS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\xff" * len(_CUTS) + b"abcdefghijklmnopqrstuvwxyz")


def chunks_of(text: str, chunk_words: int = CHUNK_WORDS) -> list[str]:
    """The overlapping chunks of a text: words in lower case and breaks, joined by spaces."""
    # 0xFF never occurs in UTF-8, so it can stand for a break while splitting.
    words = text.encode().translate(_SPLIT).replace(b"\xff", b" \xff ").split() + [b"\xff", b"\xff"]
    if len(words) == 2:
        return []
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    trigger = (hashes[1:-2] * np.uint32(31) + hashes[2:-1]) % np.uint32(chunk_words) == 0
    starts = [0, *(np.flatnonzero(trigger) + 1).tolist(), len(words) - 2]
    return [b" ".join(words[start:stop + 2]).replace(b"\xff", b"\n").decode()
            for start, stop in zip(starts, starts[1:])]


def chunk_dictionary(docs: DataFrame, group_col: str = "lang", text_col: str = "text",
                     chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Every distinct chunk of each group, with the number of its occurrences: ``group, chunk, times``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [chunks_of(text or "", chunk_words) for text in part.column("text").to_pylist()]
            rows = np.repeat(np.arange(part.num_rows), [len(chunks) for chunks in found])
            yield pa.RecordBatch.from_arrays(
                [part.column("group").take(pa.array(rows)), pa.array([c for chunks in found for c in chunks], pa.string())],
                ["group", "chunk"])

    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"),
                        F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "group string, chunk string").groupBy("group", "chunk").agg(F.count("*").alias("times"))


def _places(chunks: DataFrame) -> DataFrame:
    """Each word of the chunks with the two that follow it (null after a break)."""
    words, starts = F.col("words"), F.size("words") - 2
    places = chunks.withColumn("words", F.split("chunk", " ")).select(
        "group", "times", F.inline(F.arrays_zip(*(F.slice(words, n, starts).alias(f"w{n}") for n in (1, 2, 3)))))
    places = places.toDF("group", "times", "w1", "w2", "w3").where(F.col("w1") != BREAK)
    second = F.when(F.col("w2") != BREAK, F.col("w2"))
    return places.withColumn("w3", F.when(second.isNotNull() & (F.col("w3") != BREAK), F.col("w3"))).withColumn("w2", second)


class _BitSet:
    """Hashes as two set bits each, small enough to send; fewer than one in a hundred others seem to be in the set."""

    def __init__(self, hashes: DataFrame, count: int):
        self.rows = count * PAIR_BITS // ROW_BITS + 1
        words = hashes.select(self._row("pair").alias("row"), F.explode(F.array(*self._bits("pair"))).alias("bit")).groupBy(
            "row", F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits"))
        found = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
        filled = F.transform(F.sequence(F.lit(0), F.lit(ROW_BITS // 64 - 1)),
                             lambda n: F.coalesce(F.try_element_at(F.col("found"), n), F.lit(0).cast("long")))
        self.table = stored(words.groupBy("row").agg(found.alias("found")).select("row", filled.alias("words")), "pair_bits")

    def _row(self, name: str) -> Column:
        return F.pmod(F.shiftrightunsigned(name, 12), F.lit(self.rows).cast("long"))

    @staticmethod
    def _bits(name: str) -> list[Column]:
        """Two places within a row, from the lowest and the highest bits of the hash."""
        return [F.pmod(part, F.lit(ROW_BITS).cast("long")).cast("int") for part in (F.col(name), F.shiftrightunsigned(name, 52))]

    def mark(self, rows: DataFrame, name: str, mark: str) -> DataFrame:
        """``rows`` with a column ``mark``: whether the hash in ``name`` may be in the set."""
        low, high = (F.getbit(F.get("words", F.shiftright(bit, 6)), bit.bitwiseAND(63)) == 1 for bit in self._bits(name))
        found = rows.withColumn("row", self._row(name)).join(F.broadcast(self.table), "row", "left")
        return found.withColumn(mark, low & high).drop("row", "words")


def phrase_counts(chunks: DataFrame, min_count: int) -> DataFrame:
    """Counts of words, and of phrases that can occur ``min_count`` times: ``group, w1, w2, w3, times``.

    A row counts where its words are followed by none that could belong to a
    frequent phrase; a phrase's whole count is the sum over all rows that begin
    with it.  Pairs are counted by hash first, and only places with
    frequent pairs (or some that are taken for one) keep their following words.
    Places are many times the input, so they are never shuffled one by one.
    """
    places = _places(chunks)
    pair = lambda first, second: F.xxhash64("group", first, second)
    pairs = stored(places.where(F.col("w2").isNotNull()).groupBy(pair("w1", "w2").alias("pair"))
                   .agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).select("pair"), "frequent_pairs")
    count = pairs.count()
    # Where no word follows, the key is that of the words alone; no null keys means none that gather in one task.
    known = places.withColumn("pair", pair("w1", "w2")).withColumn("next_pair", pair("w2", "w3"))
    if count <= SENT_PAIRS:
        pairs = F.broadcast(pairs)
        known = known.join(pairs.withColumn("first", F.lit(True)), "pair", "left").join(
            pairs.select(F.col("pair").alias("next_pair"), F.lit(True).alias("second")), "next_pair", "left")
    else:
        frequent = _BitSet(pairs, count)
        known = frequent.mark(frequent.mark(known, "pair", "first"), "next_pair", "second")
    return known.select(
        "group", "times", "w1", F.when(F.col("first"), F.col("w2")).alias("w2"),
        F.when(F.col("first") & F.col("second"), F.col("w3")).alias("w3"),
    ).groupBy("group", "w1", "w2", "w3").agg(F.sum("times").alias("times"))


def _cut_score(left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down; decimals, as products can pass 64 bits."""
    exact = lambda name: f"CAST({name} AS DECIMAL(13,0))"
    return F.expr(f"(1000000 * ({exact('a')} * {exact('a')})) div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, group_col: str = "lang", text_col: str = "text", min_count: int = 10,
                 absorbed_percent: int = 50, top: int = 2000, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``top`` phrases of two or three words in each group, best first.

    Words are runs without spaces and tabs, A-Z in lower case; phrases don't
    cross line ends or any of ``.,;:!?``.  Of a phrase seen ``a`` times, cut into
    parts seen ``l`` and ``r`` times, the score is a*a / (l*r) in millionths,
    rounded down, at the cut that scores lowest.  A pair inside a phrase of three
    words that makes up ``absorbed_percent`` of its occurrences is left out.
    A null group is ``und``; null and empty texts hold no words.  Counts must stay below 10^13.

    Returns ``group, rank, phrase, a, l, r, n, score``; ``n`` counts the group's words.
    """
    chunks = stored(chunk_dictionary(docs, group_col, text_col, chunk_words), "chunks")
    counts = stored(phrase_counts(chunks, min_count), "phrases")
    frequent = lambda *names: counts.where(F.col(names[-1]).isNotNull()).groupBy("group", *names).agg(
        F.sum("times").alias("a")).where(F.col("a") >= min_count).select(
        "group", F.concat_ws(" ", *names).alias("phrase"), "a", F.lit(len(names)).alias("words"))
    phrases = stored(frequent("w1").union(frequent("w1", "w2")).union(frequent("w1", "w2", "w3")), "frequent_phrases")

    def seen(name: str) -> DataFrame:
        """Counts of a part of a phrase; every part is at least as frequent as the whole."""
        return phrases.select("group", F.col("phrase").alias(name), F.col("a").alias(f"{name}_times"))

    def scored(words: int) -> DataFrame:
        """Phrases with the counts and score of their worst cut."""
        found = phrases.where(F.col("words") == words)
        for k in range(1, words):
            found = found.withColumn(f"left{k}", F.substring_index("phrase", " ", k)).withColumn(
                f"right{k}", F.substring_index("phrase", " ", k - words)) \
                .join(seen(f"left{k}"), ["group", f"left{k}"]).join(seen(f"right{k}"), ["group", f"right{k}"])
        cuts = [F.struct(_cut_score(f"left{k}_times", f"right{k}_times").alias("score"), F.lit(k).alias("k"),
                         F.col(f"left{k}_times").alias("l"), F.col(f"right{k}_times").alias("r")) for k in range(1, words)]
        return found.select("group", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut"))

    longer = phrases.where("words = 3")
    inside = longer.select("group", F.substring_index("phrase", " ", 2).alias("phrase"), "a").union(
        longer.select("group", F.substring_index("phrase", " ", -2).alias("phrase"), "a"))
    inside = inside.groupBy("group", "phrase").agg(F.max("a").alias("longest"))
    pairs = scored(2).join(inside, ["group", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a"))).drop("longest")
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    best = ordinal_within(pairs.union(scored(3)), ["group"], order, "rank")
    totals = counts.groupBy("group").agg(F.sum("times").alias("n"))
    return best.where(F.col("rank") <= top).join(totals, "group").select(
        "group", "rank", "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").cast("long").alias("score"))
