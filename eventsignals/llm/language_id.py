"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, the strongest
response of each filter is pooled, and a softmax layer turns the pooled
responses into languages.  The network is trained in numpy on a bounded sample
of labelled texts and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsignals.llm.batches import text_slices

#: Bytes of a window, and the filters: how many of each width.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled windows to learn from, per language.
TRAIN_WINDOWS = 1000
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """One weight per filter, offset and byte; then a dense layer over the pooled responses."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    _pairs: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pairs": {}}

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it was."""
        values, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            steps = windows.shape[1] - width + 1
            response = sum(weights[j][windows[:, j:j + steps]] for j in range(width))
            places.append(response.argmax(axis=1))
            values.append(response.max(axis=1))
        return np.concatenate(values, axis=1), np.concatenate(places, axis=1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As ``pooled`` without the places, by weights added up beforehand for every pair of bytes."""
        if not self._pairs:
            both = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, a.shape[1])
            for width, w in zip(WIDTHS, self.filters):
                self._pairs[width] = [both(w[j], w[j + 1]) for j in range(0, width - 1, 2)]
        pair = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        values = []
        for width, weights in zip(WIDTHS, self.filters):
            steps = windows.shape[1] - width + 1
            response = self._pairs[width][0].take(pair[:, :steps], axis=0)
            for n, table in enumerate(self._pairs[width][1:], 1):
                response += table.take(pair[:, 2 * n:2 * n + steps], axis=0)
            if width % 2:
                response += weights[-1].take(windows[:, width - 1:width - 1 + steps], axis=0)
            values.append(response.max(axis=1))
        return np.concatenate(values, axis=1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: Sequence[str], epochs: int = 10,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam steps on ``windows`` (n x length bytes) with ``labels`` (positions in languages)."""
    rng = np.random.default_rng(seed)
    total = len(WIDTHS) * FILTERS
    net = ByteNetwork(list(languages),
                      [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
                      rng.normal(0, 0.3, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.dense, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            pooled, places = net.pooled(windows[own])
            error = net.probabilities(pooled)
            error[np.arange(len(own)), labels[own]] -= 1
            error /= len(own)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = [np.zeros_like(w) for w in net.filters]
            for n, (width, slope) in enumerate(zip(WIDTHS, slopes)):
                cut = slice(n * FILTERS, (n + 1) * FILTERS)
                for j in range(width):
                    seen = np.take_along_axis(windows[own], places[:, cut] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), back[:, cut])
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def cut_windows(text: bytes, length: int = WINDOW) -> np.ndarray:
    """A text as rows of ``length`` bytes, the last one filled up with zeros."""
    data = np.frombuffer(text.lower(), np.uint8)
    rows = max(1, -(-len(data) // length))
    return np.concatenate([data, np.zeros(rows * length - len(data), np.uint8)]).reshape(rows, length)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  windows: int = TRAIN_WINDOWS) -> ByteNetwork:
    """Learn from at most ``windows`` windows of each language in ``labelled``.

    Texts are dealt over that many slots by a hash; each slot keeps one text and
    takes a window from a hashed place in it.  Rows without text, letters or language teach nothing; with
    no labelled text at all the network knows no language and every text is
    undetermined.
    """
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1) + 1
    part = F.substring(text, place.cast("int"), F.lit(WINDOW))
    drawn = labelled.where(text.rlike(r"\p{L}") & F.col(lang_col).isNotNull()) \
        .groupBy(F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(text), F.lit(windows)).alias("slot")) \
        .agg(F.min(F.struct(F.xxhash64(text, F.lit(2)).alias("order"), part.alias("part"))).alias("first"))
    rows = drawn.select("lang", "slot", "first.part").orderBy("lang", "slot").collect()
    languages = sorted({row.lang for row in rows})
    if not rows:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0))
    data = np.concatenate([cut_windows(row.part.encode())[:1] for row in rows])
    return train(data, np.array([languages.index(row.lang) for row in rows]), languages)


def identify_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (default: all) with ``lang_pred`` and ``score`` for each row.

    ``score`` is the probability of the predicted language, averaged over all
    windows of the text.  A text that is null or has no letter gets ``und`` and
    0.  The two new columns replace columns of their names.
    """
    keep = [name for name in (docs.columns if keep is None else keep) if name not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[name] for name in keep]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 1 << 18):
            names, scores = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
            texts = part.column("_text").to_pylist()
            rows = [n for n, text in enumerate(texts) if network.languages and text and _LETTER.search(text)]
            if rows:
                cut = [cut_windows(texts[n].encode()) for n in rows]
                starts = np.cumsum([0] + [len(c) for c in cut[:-1]])
                windows = np.concatenate(cut)
                pooled = np.concatenate([network.strongest(windows[at:at + 64]) for at in range(0, len(windows), 64)])
                mean = np.add.reduceat(network.probabilities(pooled), starts, axis=0) \
                    / np.array([len(c) for c in cut])[:, None]
                scores[rows] = np.minimum(mean.max(axis=1), 1)
                for n, best in zip(rows, mean.argmax(axis=1).tolist()):
                    names[n] = network.languages[best]
            yield pa.RecordBatch.from_arrays(
                [part.column(name) for name in keep] + [pa.array(names, pa.string()), pa.array(scores)],
                [*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)
