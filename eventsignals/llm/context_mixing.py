"""Scoring texts by online logistic mixing of bit predictors with exact counts.

A text is taken as its words in lower case, each closed by a space, and an end
mark.  Every bit of it is predicted from five contexts: the last one, two and
three bytes of the word, the word so far, and the word so far after the word
before it.  Each context knows how often a zero and a one followed in training.
The contexts form a chain: each mixes the prediction of the one before with its
own by gated weights, and an adaptive table corrects the outcome.

The counts are those of words and of pairs of neighbouring words, which Spark
groups.  Pairs are sorted by their first word, so all that followed a context
stands together, and the counts for every bit are sums over neighbouring rows:
no two contexts share a count, and a task holds a few groups at a time.  A
pair's cost is the same wherever it stands; texts join the costs of their pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsignals.llm.batches import text_slices
from eventsignals.llm.storage import stored

#: Sets of weights: by how often the context was seen, and whether one bit alone followed it.
GATES = 24
RATE = 0.02
#: Contexts of the last bytes of a word; their counts travel to the tasks, as alphabets bound them.
SHORT = 3
_STEPS = SHORT + 2
_LIMIT = 12.0
#: Scores travel from words to pairs as small integers.
_SCALE = 10
_GROUP_ROWS = 1 << 13
_BLOCK = 1 << 14
_END = b"\n"


@dataclass
class Mixing:
    """Weights of each step of the chain for the score before, the own counts and a constant; corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def start(cls) -> Mixing:
        weights = np.tile([0.4, 0.6, 0.0], (_STEPS, GATES, 1))
        weights[:, :2] = [1, 0, 0]  # a context never seen changes nothing
        return cls(weights, np.zeros((256 * GATES, 2)))

    def step(self, n: int, score: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        """Inputs, gate and new score of one context."""
        inputs = np.stack((score, np.log((ones + 0.02) / (zeros + 0.02)), np.full(len(score), 0.3)))
        gate = 2 * np.minimum(np.frexp(zeros + ones)[1].clip(0), GATES // 2 - 1) + (np.minimum(zeros, ones) == 0)
        return inputs, gate, np.einsum("in,ni->n", inputs, self.weights[n][gate]).clip(-_LIMIT, _LIMIT)

    @staticmethod
    def place(score: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The entry that corrects a score, by the byte so far."""
        return node * GATES + ((score + _LIMIT) * (GATES - 1) / (2 * _LIMIT)).astype(np.int64)


@dataclass
class LanguageModel:
    """A fitted model: all training pairs with their counts, counts after short contexts, and the weights."""

    pairs: DataFrame
    short: DataFrame
    mixing: Mixing
    tokens: int
    distinct: int


class _Bits:
    """All bits of some words, eight in a row for each byte."""

    def __init__(self, words: list[bytes], times: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(words), np.uint8)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.byte_place = np.arange(len(self.data)) - self.starts[self.word]
        self.bits = np.unpackbits(self.data).reshape(-1, 8)
        self.nodes = (1 << np.arange(8)) | self.data[:, None].astype(np.int64) >> np.arange(8, 0, -1)
        self.times = times

    def short_contexts(self, length: int) -> np.ndarray:
        """A number for each bit that names the last ``length`` bytes of the word and the byte so far."""
        key = length << 2 | np.minimum(self.byte_place, length)
        for back in range(1, length + 1):
            last = np.concatenate((np.zeros(back, np.int64), self.data[:-back]))[:len(self.data)]
            key = key << 8 | np.where(self.byte_place >= back, last, 0)
        return key[:, None] << 8 | self.nodes

    def followers(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many zeros and ones followed the word so far, for each bit.

        The words are sorted within groups; ``first`` marks where these start.
        """
        ones = self.bits * self.times[self.word, None].astype(np.float32)
        zeros = self.times[self.word, None].astype(np.float32) - ones
        rows, new, at_byte = np.arange(len(self.sizes)), first.copy(), 0
        while True:
            shared = ~(new & np.append(new[1:], True))  # a word that stands alone has its own counts only
            shared &= self.sizes[rows] > at_byte
            rows, new = rows[shared], new[shared]
            if not len(rows):
                return zeros, ones
            at, times = self.starts[rows] + at_byte, self.times[rows]
            for n in range(8):
                bit = self.bits[at, n]
                starts, group = np.flatnonzero(new), np.cumsum(new) - 1
                one = np.add.reduceat(times * bit, starts)
                ones[at, n], zeros[at, n] = one[group], (np.add.reduceat(times, starts) - one)[group]
                new[1:] |= bit[1:] != bit[:-1]
            at_byte += 1


def _words(text: bytes) -> list[bytes]:
    return [word + b" " for word in text.lower().split()] + [_END]


def _texts(docs: DataFrame, text_col: str, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))


def word_pairs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(before, word, times)``: how often each word follows another; nothing stands before the first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            found: Counter[tuple[bytes, bytes]] = Counter()
            for text in part.column("_text").to_pylist():
                words = _words(text)
                found.update(zip([b"", *words], words))
            before, word = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(before, pa.binary()), pa.array(word, pa.binary()),
                                              pa.array(list(found.values()), pa.int64())], ["before", "word", "times"])

    return _summed(_texts(docs, text_col).mapInArrow(run, "before binary, word binary, times long"))


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("before", "word").agg(F.sum("times").alias("times"))


def _groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of rows with equal values in ``column``, and where groups start."""
    held, rows, least = [], 0, _GROUP_ROWS

    def cut(table: pa.Table) -> np.ndarray:
        values = table.column(column).combine_chunks()
        return np.append(True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False))

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least:
            table = pa.Table.from_batches(held)
            first = cut(table)
            last = int(np.flatnonzero(first)[-1])
            if last:
                yield table.slice(0, last), first[:last]
            held, rows = table.slice(last).to_batches(), rows - last
            least = max(_GROUP_ROWS, 2 * rows)
    if rows:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def _short_counts(words: DataFrame) -> DataFrame:
    """``(context, zeros, ones)`` for the contexts of a word's last bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _Bits(batch.column("word").to_pylist(), batch.column("times").to_numpy())
            bit, times = bits.bits.ravel(), np.repeat(bits.times[bits.word], 8)
            for length in range(1, SHORT + 1):
                keys, entry = np.unique(bits.short_contexts(length).ravel(), return_inverse=True)
                ones = np.bincount(entry, times * bit, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.bincount(entry, times, len(keys)) - ones), pa.array(ones)],
                    ["context", "zeros", "ones"])

    found = words.mapInArrow(run, "context long, zeros double, ones double")
    return found.groupBy("context").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


class _Chain:
    """Runs some steps of the chain over groups of rows; learns from them, or gives their scores.

    With ``as_new``, what each word itself added once to the counts is left out.
    """

    def __init__(self, mixing: Mixing, learn: bool, as_new: bool):
        self.mixing, self.learn, self.as_new = Mixing(mixing.weights.copy(), mixing.corrections.copy()), learn, as_new
        self.seen, self.sums = np.zeros((_STEPS, GATES)), np.zeros((_STEPS, GATES, 3))

    def run(self, bits: _Bits, score: np.ndarray, steps: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray | None]]):
        """Scores after ``steps``: zeros, ones, and which bits they hold for."""
        bit, node = bits.bits.ravel(), bits.nodes.ravel()
        times = np.repeat(bits.times[bits.word], 8).astype(float)
        order = np.random.default_rng(0).permutation(len(bit)) if self.learn else np.arange(len(bit))
        out = np.empty(len(bit))
        for at in range(0, len(bit), _BLOCK):
            here = order[at:at + _BLOCK]
            now, one, weight = score[here], bit[here], times[here]
            for n, (zeros, ones, holds) in steps.items():
                zeros, ones = zeros.ravel()[here], ones.ravel()[here]
                if self.as_new:
                    zeros, ones = np.maximum(zeros - (one == 0), 0), np.maximum(ones - one, 0)
                inputs, gate, new = self.mixing.step(n, now, zeros, ones)
                used = np.ones(len(here), bool) if holds is None else holds[here]
                if self.learn:
                    share = weight * used
                    error = (one - 1 / (1 + np.exp(-new))) * share
                    total = np.bincount(gate, share, GATES)
                    for i in range(3):
                        self.mixing.weights[n, :, i] += RATE * np.bincount(gate, error * inputs[i], GATES) / np.maximum(total, 1)
                    self.seen[n] += total
                    self.sums[n] += self.mixing.weights[n] * total[:, None]
                now = np.where(used, new, now)
            if self.learn and _STEPS - 1 in steps:
                np.add.at(self.mixing.corrections.reshape(-1), 2 * Mixing.place(now, node[here]) + one, weight)
            out[here] = now
        return out

    def costs(self, bits: _Bits, score: np.ndarray) -> np.ndarray:
        """The log10 probability of each word."""
        mixed = 1 / (1 + np.exp(-score))
        zeros, ones = self.mixing.corrections[Mixing.place(score, bits.nodes.ravel())].T
        one = (mixed + (ones + 32 * mixed) / (zeros + ones + 32)) / 2
        return np.bincount(np.repeat(bits.word, 8), np.log10(np.where(bits.bits.ravel() == 1, one, 1 - one)), len(bits.sizes))

    def learnt(self) -> pa.RecordBatch:
        values = np.concatenate((self.seen.ravel(), self.sums.ravel(), self.mixing.corrections.ravel()))
        kept = np.flatnonzero(values)
        return pa.RecordBatch.from_arrays([pa.array(kept), pa.array(values[kept])], ["at", "value"])


_LEARNT = "at long, value double"


def _together(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Sorted groups in as many tasks as shuffles have; few bytes are much work here, so tasks are not merged."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, group).sortWithinPartitions(*order)


def _averaged(found: DataFrame, mixing: Mixing) -> Mixing:
    """Weights averaged over all tasks by what each gate saw, and the sum of the corrections."""
    sums = np.zeros(4 * _STEPS * GATES + 512 * GATES)
    for row in found.groupBy("at").agg(F.sum("value").alias("value")).collect():
        sums[row.at] = row.value
    seen, weights, corrections = np.split(sums, [_STEPS * GATES, 4 * _STEPS * GATES])
    seen, weights = seen.reshape(_STEPS, GATES, 1), weights.reshape(_STEPS, GATES, 3)
    return Mixing(np.where(seen > 0, weights / np.maximum(seen, 1), mixing.weights), corrections.reshape(-1, 2))


def _over_words(pairs: DataFrame, short: DataFrame, mixing: Mixing, learn_weights: bool, as_new: bool) -> DataFrame:
    """Run the steps inside words: what was learnt, or ``(word, word_times, scores)``."""
    table = short.toArrow().sort_by("context")
    sent = pairs.sparkSession.sparkContext.broadcast(tuple(table.column(n).to_numpy() for n in ("context", "zeros", "ones")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, all_zeros, all_ones = sent.value
        chain = _Chain(mixing, learn_weights, as_new)
        for rows, first in _groups(batches, "head"):
            bits = _Bits(rows.column("word").to_pylist(), rows.column("times").to_numpy())
            steps = {}
            for length in range(1, SHORT + 1):
                keys = bits.short_contexts(length).ravel()
                at = np.minimum(np.searchsorted(contexts, keys), max(len(contexts) - 1, 0))
                known = contexts[at] == keys if len(contexts) else np.zeros(len(keys), bool)
                steps[length - 1] = (*(np.where(known, x[at], 0) if len(x) else np.zeros(len(keys))
                                       for x in (all_zeros, all_ones)), None)
            # Up to here the last bytes are the word so far.
            steps[SHORT] = (*bits.followers(first), np.repeat(bits.byte_place >= SHORT, 8))
            score = chain.run(bits, np.zeros(bits.bits.size), steps)
            if not learn_weights:
                ends = np.append(bits.starts, len(bits.data)) * 8
                packed = pa.Array.from_buffers(pa.binary(), len(bits.sizes), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.rint(score * _SCALE).astype(np.int8))])
                yield pa.RecordBatch.from_arrays([*(rows.column(n).combine_chunks() for n in ("word", "times")), packed],
                                                 ["word", "word_times", "scores"])
        if learn_weights:
            yield chain.learnt()

    words = pairs.groupBy("word").agg(F.sum("times").alias("times")).withColumn("head", F.substring("word", 1, SHORT))
    return _together(words, "head", "word").mapInArrow(
        run, _LEARNT if learn_weights else "word binary, word_times long, scores binary")


def _over_pairs(pairs: DataFrame, words: DataFrame, mixing: Mixing, learn_weights: bool) -> DataFrame:
    """Run the step that knows the word before: what was learnt, or ``(before, word, word_times, cost)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = _Chain(mixing, learn_weights, as_new=learn_weights)
        for rows, first in _groups(batches, "before"):
            bits = _Bits(rows.column("word").to_pylist(), rows.column("times").to_numpy())
            score = np.frombuffer(b"".join(rows.column("scores").to_pylist()), np.int8) / _SCALE
            score = chain.run(bits, score, {_STEPS - 1: (*bits.followers(first), None)})
            if not learn_weights:
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(n).combine_chunks() for n in ("before", "word", "word_times")),
                     pa.array(chain.costs(bits, score))], ["before", "word", "word_times", "cost"])
        if learn_weights:
            yield chain.learnt()

    return _together(pairs.join(words, "word"), "before", "before", "word").mapInArrow(
        run, _LEARNT if learn_weights else "before binary, word binary, word_times long, cost double")


def fit(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; a null text is empty."""
    pairs = stored(word_pairs(docs, text_col), "word_pairs")
    words = pairs.groupBy("word").agg(F.sum("times").alias("times"))
    totals = words.agg(F.sum("times").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    short = stored(_short_counts(words), "short_contexts")
    mixing = _averaged(_over_words(pairs, short, Mixing.start(), learn_weights=True, as_new=True), Mixing.start())
    as_new = _over_words(pairs, short, mixing, learn_weights=False, as_new=True)
    mixing = _averaged(_over_pairs(pairs, as_new, mixing, learn_weights=True), mixing)
    return LanguageModel(pairs, short, mixing, totals.tokens or 0, totals.distinct)


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every text: the columns in ``keep`` and, per row,

    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts with one
    added), ``score`` (log10 probability by the mixed bit model) and
    ``bits_per_byte`` of the latter.  A null text is empty and has its end only.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 1 << 20):
            row, pairs, here = [], [], []
            for n, text in enumerate(part.column("_text").to_pylist()):
                words = _words(text)
                found = Counter(zip([b"", *words], words))
                row += [n] * len(found)
                pairs += found
                here += found.values()
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(name).take(rows) for name in (*keep, "_row")]
                + [pa.array(x, pa.binary()) for x in zip(*pairs)] + [pa.array(here, pa.int64())],
                [*keep, "_row", "before", "word", "_here"])

    renamed = {name: f"_keep_{n}" for n, name in enumerate(keep)}
    texts = _texts(docs, text_col, *(F.col(name).alias(new) for name, new in renamed.items()))
    texts = texts.withColumn("_row", F.monotonically_increasing_id())
    names, keep = keep, list(renamed.values())
    schema = T.StructType([*(texts.schema[name] for name in (*keep, "_row")), T.StructField("before", T.BinaryType()),
                           T.StructField("word", T.BinaryType()), T.StructField("_here", T.LongType())])
    found = texts.mapInArrow(run, schema)
    asked = found.select("before", "word", F.lit(0).cast("long").alias("times"))
    pairs = stored(_summed(model.pairs.unionByName(asked)), "asked_pairs")
    words = _over_words(pairs, model.short, model.mixing, learn_weights=False, as_new=False)
    priced = _over_pairs(pairs, words, model.mixing, learn_weights=False)
    here = F.col("_here")
    total = found.join(priced, ["before", "word"]).groupBy("_row").agg(
        *(F.first(name).alias(name) for name in keep), F.sum(here).alias("n_tokens"),
        F.sum(F.when(F.col("word_times") > 0, here).otherwise(0)).alias("n_known"),
        F.sum(here * F.log10(F.col("word_times") + 1)).alias("_base"), F.sum(here * F.col("cost")).alias("score"),
        F.sum(here * F.length("word")).alias("_bytes"))
    return total.select(
        *(F.col(new).alias(name) for name, new in zip(names, keep)), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("_bytes")).alias("bits_per_byte"))
