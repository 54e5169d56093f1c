"""Sharding, phrases and the hash tree against plain Python, on small tables made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eventsignals.llm import collocations, hash_tree, jobs, sharding
from eventsignals.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
#: As the documents, with further columns whose names the operators use themselves.
CLASHING = SCHEMA + ", shard string, slot string, root string, proof string, times string, chunk string, w1 string"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "The", "new", "york", "times", "of", "ÉTÉ", "x\x00y", "a\x1cb", "ab c", "1", "日本"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ;\r"]
    prose = lambda n: "".join(rng.choice(words[:rng.randint(2, 12)]) + rng.choice(ends) for _ in range(n))
    rows = [(n, prose(rng.randint(0, 60)), rng.choice(["en", "en", "de", None]), "s", n) for n in range(3, 150)]
    rows += [(n, rows[7][1], "en", None, None) for n in range(150, 180)]
    rows += [(200, None, "en", "s", 0), (201, "", "en", "s", 0), (202, " \n\t", None, "s", 3), (203, "no capitals", "fr", "", -4),
             (204, "of the " * 3000, "de", "s", 1), (205, "x" * 90000, "de", "s", 1)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = new_run_dir(spark, "made_up_documents")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], CLASHING)


def _clashing(spark, rows):
    return spark.createDataFrame([(*row, *"abcdefg") for row in rows], CLASHING)


def test_shards_by_key(spark, folder, rows):
    got = jobs.shard_assignment(spark, folder).collect()
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    assert {r.doc_id: (r.size, r.text_crc32, r.law) for r in got} == {
        doc: (len(text) + 1, crc32(text), "key") for doc, text in texts.items()} and len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values()) and set(slots) == set(range(8))
    assert any(r.grown_shard == 8 for r in got)


def test_rows_move_only_where_weights_change(spark):
    tree = [sharding.Shard(n, f"r{n // 6}", f"k{n // 2 % 3}", 1 + n % 3) for n in range(12)]
    heavier = [sharding.Shard(s.number, s.region, s.rack, s.weight * 3 if s.number == 2 else s.weight) for s in tree]
    ids = spark.range(60000)
    shares = Counter(r[0] for r in ids.select(sharding.shard_of(F.col("id"), tree)).collect())
    total = sum(s.weight for s in tree)
    assert all(abs(shares[s.number] - 60000 * s.weight / total) < 500 for s in tree)
    moves = ids.select(sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new"))
    moves = {(r.old, r.new) for r in moves.where("old != new").distinct().collect()}
    region, rack = {s.number: s.region for s in tree}, {s.number: (s.region, s.rack) for s in tree}
    # Into the heavier region from outside; inside it, only into the heavier rack; inside that, into the shard.
    assert all(region[new] == "r0" for _, new in moves)
    assert all(rack[new] == rack[2] for old, new in moves if region[old] == "r0")
    assert all(new == 2 for old, new in moves if rack[old] == rack[2])
    emptied = [sharding.Shard(s.number, s.region, s.rack, 0 if s.region == "r1" else 1) for s in tree]
    assert {r[0] for r in ids.select(sharding.shard_of(F.col("id"), emptied)).distinct().collect()} == set(range(6))
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), [sharding.Shard(0, "r", "k", 0)])


def test_shards_of_odd_rows(spark, rows, empty):
    odd = _clashing(spark, [*rows[:20], *rows[:3], (None, None, None, None, None), (None, "b", None, None, None)])
    got = sharding.assign_shards(odd, sharding.standard_tree(3)).collect()
    assert len(got) == 25 and len({r.shard for r in got if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in got}) == 25
    assert sharding.assign_shards(empty, sharding.standard_tree(3)).count() == 0


def _phrases(rows, min_count=10, top=2000):
    """Every phrase counted where it stands, without chunks."""
    seen, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                seen[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in seen.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in kept.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in kept.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def test_collocations(spark, folder, rows):
    got = jobs.phrase_collocations(spark, folder)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = _phrases(rows)
    assert len(want) > 50 and sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("chunk_words", [1, 2, 5, 10 ** 9])
def test_phrases_of_any_chunk_length(spark, rows, chunk_words):
    got = collocations.collocations(_clashing(spark, rows), min_count=4, top=30, chunk_words=chunk_words)
    assert sorted(tuple(r) for r in got.collect()) == _phrases(rows, 4, 30)


def test_phrases_with_more_frequent_pairs_than_are_sent(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "SENT_PAIRS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    try:
        got = [tuple(row) for row in collocations.collocations(_clashing(spark, rows)).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert sorted(got) == _phrases(rows)


def test_many_frequent_pairs_do_not_shuffle_every_word(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "SENT_PAIRS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        counts = collocations.phrase_counts(collocations.chunk_dictionary(_clashing(spark, rows)), 10)
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_beyond_64_bits(spark):
    numbers = spark.createDataFrame([(9 * 10 ** 11, 10 ** 12 - 1, 10 ** 12 - 3)], "a long, l long, r long")
    a, left, right = numbers.first()
    assert numbers.select(collocations._cut_score("l", "r")).first()[0] == 1000000 * a * a // (left * right)


def test_no_phrases(spark, empty):
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(empty.sparkSession.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def _tree(nodes):
    """The root, and for each leaf the hashes (left, right) beside its way up."""
    proofs, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, spot in enumerate(spots):
            first = spot - spot % 8
            proofs[leaf].append(("".join(nodes[first:spot]), "".join(nodes[spot + 1:first + 8])))
            spots[leaf] = spot // 8
        nodes = [_digest(*nodes[n:n + 8]) for n in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _manifest(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([_leaf((r[0], r[3], r[2], r[4], r[1])) for r in groups[lang]]) for lang in names]
    root, tops = _tree([subroot for subroot, _ in trees])
    for lang, (subroot, proofs), top in zip(names, trees, tops):
        for (doc, text, _, source, chars), proof in zip(groups[lang], proofs):
            leaf = node = _leaf((doc, source, lang, chars, text))
            if text is not None and crc32(str(doc).encode()) % 3 == 0:
                node = _leaf((doc, source, lang, chars, re.sub("[A-Z]", lambda m: m[0].lower(), text)))
            for before, after in proof + top:
                node = _digest(before, node, after)
            yield doc, leaf, subroot, root, _digest(*(side for step in proof + top for side in step)), node, node == root


def test_manifest_proofs(spark, folder, rows):
    got = jobs.manifest_proofs(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted(tuple(r) for r in got.collect())
    assert got == sorted(_manifest(rows)) and {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("group, leaves", [("one", 1), ("one", 8), ("one", 9), ("one", 65), ("one", 521), ("many", 70)])
def test_blocks_exchange_hashes(spark, group, leaves):
    """With blocks of eight leaves, so that small trees take several rounds."""
    rows = [(n, _digest(str(n)), f"g{n:03}" if group == "many" else None) for n in range(leaves)]
    table = spark.createDataFrame(rows, "n long, leaf string, g string").repartition(3)
    got = hash_tree.hash_tree(table, "leaf", "g", "n", block_levels=1).orderBy("n").collect()
    root, proofs = _tree([leaf for _, leaf, _ in rows])
    assert [[tuple(step) for step in r.proof] for r in got] == proofs and {r.root for r in got} == {root}


def test_manifest_of_odd_rows(spark, rows, empty):
    odd = _clashing(spark, [*rows[:9], *rows[:9], (None, None, None, None, None)])
    odd = odd.withColumn("leaf", hash_tree.leaf_hash([F.col("doc_id")]))
    got = hash_tree.hash_tree(odd, "leaf", "lang", "doc_id")
    ends = got.select(hash_tree.fold(F.col("leaf"), F.col("proof")), "root").collect()
    assert len(ends) == 19 and all(found == root for found, root in ends) and len({root for _, root in ends}) == 1
    assert hash_tree.hash_tree(empty.withColumn("leaf", F.lit("")), "leaf", "lang", "doc_id").count() == 0
