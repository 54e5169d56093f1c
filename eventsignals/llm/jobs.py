"""The text operators applied to whole tables of a folder, one job each.

Each job takes ``(spark, folder)``.  Texts and token ids are returned as
digests, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.llm import (
    code_search, collocations, context_mixing, hash_tree, language_id, line_dedup, packing, passage_dedup,
    piece_encoding, secret_scan, sharding, simhash_dedup, vector_dedup,
)
from eventsignals.llm.storage import stored
from eventsignals.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """The part, from 0, that a row belongs to when rows are split for held-out tests."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near-duplicate group."""
    return simhash_dedup.simhash_groups(table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, new_run_dir(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    spans = F.concat_ws(",", F.transform("secrets", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    return found.select("doc_id", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.SECRET_RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    network = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_language(docs.withColumn("held_out", held_out), network, keep=["doc_id", "held_out"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as training sequences whose lengths are powers of two."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each vector."""
    return vector_dedup.vector_groups(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every vector whose id is divisible by 100."""
    codes = stored(code_search.sign_codes(table(spark, folder, "embeddings")), "sign_codes")
    found = code_search.nearest_codes(codes, codes.where(F.col("id") % 100 == 0), k=10)
    return found.withColumnRenamed("id", "vec_id")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded into pieces and decoded again."""
    return piece_encoding.encode_and_decode(
        table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), digests=True)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what stays."""
    kept = passage_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by word counts and by the mixed bit model; a seventh is held out."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = context_mixing.fit(docs.where(~F.col("held_out")))
    return context_mixing.score(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, and where it goes once a ninth is added."""
    tree, grown = sharding.standard_tree(8), sharding.standard_tree(9)
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return sharding.assign_shards(sizes, tree).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest-knit phrases of every language."""
    return collocations.collocations(table(spark, folder, "documents")).withColumnRenamed("group", "lang")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree's root and a proof for every document, checked with a third of the texts tampered with.

    Tampering lower-cases A-Z; a text without capitals stays as it was and still leads to the root.
    """
    values = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    tampered = F.when(fold(3) == 0, hash_tree.leaf_hash(values(F.translate("text", capitals, small))))
    leaves = table(spark, folder, "documents").select(
        "doc_id", "lang", hash_tree.leaf_hash(values(F.col("text"))).alias("leaf"), tampered.alias("tampered"))
    proven = hash_tree.hash_tree(leaves, "leaf", "lang", "doc_id")
    folded = proven.select("doc_id", "leaf", "subroot", "root",
                           F.sha2(hash_tree.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                           hash_tree.fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
