"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The distinct words of a slice of texts are laid out as one flat array of
symbols.  In each round every word merges its best pair, all words at once,
and words without a pair left are taken out.  Texts are then put together from
the ids of their words.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices

SPACE = "▁"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
_WORDS = re.compile(" +[^ ]*|[^ ]+")
_NO_PAIR = np.iinfo(np.int32).max
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """Encoder and decoder for a BPE model that leaves its input as it is, apart from marking spaces.

    The sentencepiece library only reads the model file here.
    """

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.get_piece_size()
        pieces = [reader.id_to_piece(i) for i in range(size)]
        special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i) or reader.is_byte(i)
                   for i in range(size)]
        own = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if any(SPACE in piece.lstrip(SPACE) for piece in own):
            raise ValueError("a piece goes on after the end of a word; words can't be encoded one by one")
        self.size, self.begin, self.end = size, reader.bos_id(), reader.eos_id()
        self.byte_ids = np.zeros(256, "<i4")
        self.surfaces = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i in range(size):
            if reader.is_byte(i):
                self.surfaces[i] = bytes([int(pieces[i][3:5], 16)])
                self.byte_ids[int(pieces[i][3:5], 16)] = i
            elif reader.is_control(i):
                self.surfaces[i] = b""
            elif reader.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
        # A character that is no piece gets a symbol of its own beyond the pieces.
        self.characters = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in own.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        levels = {score: n for n, score in enumerate(sorted({reader.get_score(i) for i in own.values()}, reverse=True))}
        rank = {piece: levels[reader.get_score(i)] for piece, i in own.items()}
        symbol = lambda part: own.get(part, size + ord(part) if len(part) == 1 else None)
        pairs, best_around = {}, dict.fromkeys(own, _NO_PAIR)
        for piece, i in own.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[piece], i)
                for part in (piece[:cut], piece[cut:]):
                    if part in best_around:
                        best_around[part] = min(best_around[part], rank[piece])
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key][0] for key in self.pair_keys.tolist()] + [_NO_PAIR], np.int32)
        self.pair_merged = np.array([pairs[key][1] for key in self.pair_keys.tolist()] + [0], np.int64)
        # Merging into such a piece never opens a pair that comes before it, so
        # a word may merge all its occurrences of the pair at once.
        self.settled = np.zeros(size, bool)
        for piece, i in own.items():
            self.settled[i] = best_around[piece] > rank[piece]
        # Characters that stand side by side in some piece; no merge joins any others.
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for piece in own for a, b in zip(piece, piece[1:])}), np.int64)
        self.known: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        at[self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] != keys] = len(self.pair_keys)
        return self.pair_ranks[at], self.pair_merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each (non-empty) word as little-endian 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        symbols = self.characters[codes]
        whole = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        # A long word falls into parts that merge on their own; from here on these are the words.
        cut = (whole[:-1] != whole[1:]) | ~np.isin(codes[:-1] << 32 | codes[1:], self.neighbours)
        whole = whole[np.append(True, cut)]
        word = np.append(0, np.cumsum(cut))
        rank, merged = np.full(len(symbols), _NO_PAIR, np.int32), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], merged[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.concatenate(([True], word[1:] != word[:-1]))
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, starts)[np.cumsum(first) - 1]
            going = best < _NO_PAIR
            if not going.all():
                ready.append((word[~going], symbols[~going]))
                word, symbols, rank, merged, best = (x[going] for x in (word, symbols, rank, merged, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping occurrences every second one counts, from the left.
            run = np.concatenate(([True], np.diff(at) != 1))
            offset = at - at[run][np.cumsum(run) - 1]
            leftmost = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            at = at[leftmost | (self.settled[merged[at]] & (offset % 2 == 0))]
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            place = (np.cumsum(stay) - 1)[at]
            word, symbols, rank, merged = (x[stay] for x in (word, symbols, rank, merged))
            changed = np.unique(np.concatenate((place, place[place > 0] - 1)))
            rank[changed] = _NO_PAIR
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], merged[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*ready))
        order = np.argsort(word, kind="stable")
        word, symbols = whole[word[order]], symbols[order]
        if (symbols >= self.size).any():
            word, symbols = self._in_bytes(word, symbols)
        data = symbols.astype("<i4").tobytes()
        ends = np.searchsorted(word, np.arange(len(words)), side="right") * 4
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _in_bytes(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are no pieces by the pieces of their UTF-8 bytes."""
        code = symbols - self.size
        times = np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        out = np.repeat(symbols, times)
        spelled = "".join(map(chr, code[code >= 0].tolist())).encode()
        out[np.repeat(code >= 0, times)] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return np.repeat(word, times), out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with the begin and end ids, as little-endian 32-bit integers."""
        split = [_WORDS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        wanted = set().union(*split)
        fresh = wanted - self.known.keys()
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self.known.clear()
            fresh = wanted
        if fresh:
            words = list(fresh)
            self.known.update(zip(words, self.encode_words([word.replace(" ", SPACE) for word in words])))
        begin, end = (np.array([i], "<i4").tobytes() for i in (self.begin, self.end))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian 32-bit integers; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "each_byte")


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                      digests: bool = False) -> DataFrame:
    """Encode each text with begin and end ids, and decode the ids again.

    Returns the id, ``n_tokens``, ``ids`` (binary, little-endian 32-bit
    integers) and ``decoded``; or, with ``digests``, the SHA-256 of both in
    ``ids_sha256`` and ``decoded_sha256`` instead, which spares moving them.
    A null or empty text has the begin and end ids only.  Every row is encoded
    for itself, whatever its id.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for part in text_slices(batches):
            ids = codec.encode([text or "" for text in part.column("text").to_pylist()])
            decoded = map(codec.decode, ids)
            if digests:
                first = pa.array([hashlib.sha256(x).hexdigest() for x in ids])
                second = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])
            else:
                first, second = pa.array(ids, pa.binary()), pa.array(decoded, pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), first, second], names)

    kinds = ("string", "string") if digests else ("binary", "string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, n_tokens long, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}") \
        .withColumnRenamed("id", id_col)
