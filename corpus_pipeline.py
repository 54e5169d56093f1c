"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their own columns; the last one returns token sequences.  ``run`` writes
each stage's result and reads it back as the next one's input; the sequences are
written in buckets of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.llm import language_id, line_dedup, packing, secret_scan, simhash_dedup
from eventsignals.llm.jobs import table, tokenizer_file
from eventsignals.llm.storage import stored
from eventsignals.session import new_run_dir


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it); set ``lang`` to the language found.

    A given language stays where the network is unsure, that is, where it
    finds no language likelier than all others together.
    """
    network = language_id.fit_languages(docs)
    named = language_id.identify_language(docs, network).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) | (F.lit(not network.languages) & F.col("text").rlike(r"\p{L}")))
    found = F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    return named.withColumn("lang", F.coalesce(F.when(F.col("score") > 0.5, found), "lang", found)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have nothing else."""
    left = line_dedup.drop_repeated_lines(docs)
    return _as_documents(left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash_dedup.simhash_groups(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    found = secret_scan.find_secrets(docs, new_run_dir(spark, "secret_ledger"))
    return _as_documents(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the documents into token sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        docs = packing.stored_buckets(result) if stage is pack_sequences else stored(result, name.replace(" ", "_"))
    return docs
