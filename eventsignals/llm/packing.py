"""Packing token sequences by powers of two, so that none crosses documents.

A document of n tokens is cut by the binary digits of n: as many pieces of the
full length as fit, then one piece for each further digit.  Every piece is a
training sequence of its own without any padding, and pieces of equal length
form a bucket from which batches are drawn.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.llm.batches import text_slices
from eventsignals.llm.storage import stored

#: Tokens of the longest sequence; a power of two.
MAX_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: How byte-level BPE of this kind splits a text before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def binary_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Cut a length into powers of two up to ``longest``, long ones first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length()))
                                              if rest >> bit & 1]


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: id, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.
    ``length`` is the bucket; ``stored_buckets`` writes one folder for each, to
    read batches of equal length.  Each sequence holds one piece, so ``offset`` is
    0.  ``ranks_file`` is a byte-level BPE vocabulary of ranks, read here and
    sent along.  A null or empty text gives the end id alone; rows that share
    an id, or have none, are packed each for itself.
    """
    if max_tokens & (max_tokens - 1) or max_tokens < 1:
        raise ValueError("max_tokens must be a power of two")
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        end = np.array([end_id], "<u4").tobytes()
        for part in text_slices(batches):
            row, starts, lengths, totals, ids = [], [], [], [], []
            for n, text in enumerate(part.column("text").to_pylist()):
                tokens = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                at, total = 0, len(tokens) // 4
                for length in binary_lengths(total, max_tokens):
                    row.append(n)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(tokens[4 * at:4 * (at + length)])
                    at += length
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in
                                                                     (starts, lengths, totals)),
                 pa.array(ids, pa.binary())], ["id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()) \
        .withColumn("offset", F.lit(0).cast("long")).withColumnRenamed("id", id_col)


def stored_buckets(sequences: DataFrame) -> DataFrame:
    """Write packed sequences with a folder for each length, and return the written table."""
    return stored(sequences, "packing", "length")
