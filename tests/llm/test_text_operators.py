"""The text operators against plain Python on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql.functions import input_file_name
from tokenizers import Tokenizer

import corpus_pipeline
from eventsignals.llm import (
    code_search, context_mixing, language_id, line_dedup, packing, passage_dedup, piece_encoding, secret_scan,
    simhash_dedup, vector_dedup,
)
from eventsignals.llm.components import connected_components
from eventsignals.llm.storage import stored
from eventsignals.session import new_run_dir

SCHEMA = "doc_id long, text string, n_lines string, score string, secrets string, component_id string"
SPACE = " \t\n\v\f\r"


def _texts() -> list[tuple[int | None, str | None]]:
    """Words at random, copies, near copies, shared lines and passages, and everything odd."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ".\n", ","]) for _ in range(n))
    passage, line = prose(40), "  This LINE is in many documents\t"
    rows = [(n, prose(rng.randint(1, 120))) for n in range(10, 50)]
    rows += [(n, f"{prose(5)}\n{line}\n{passage} {prose(20)}") for n in range(50, 60)]
    rows += [(60, rows[3][1]), (5, rows[3][1]), (61, rows[30][1] + " more"), (62, None), (63, ""), (64, " \n\t "),
             (65, "\n\n"), (66, "ß日本語 ▁ \x00 <|endoftext|> É"), (67, "x" * 5000), (68, prose(6000)), (69, "1234 !?"),
             (None, f"{line}\n{passage}"), (63, "")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With further columns whose names the operators use themselves."""
    return stored(spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3), "texts")


def _key(row):
    return tuple((value is None, value if value is not None else 0) for value in row)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(8, 40)] + [(1, 1), (None, 3), (900, 7), (7, 900)]
    got = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert got == {**{n: 100 for n in range(100, 161)}, **{n: 7 for n in [*range(7, 40), 900]}}


def test_simhash_groups(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for _, text in rows]
    label = [doc if doc is not None else math.inf for doc, _ in rows]
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(rows))]
    got = simhash_dedup.simhash_groups(docs).collect()
    want = [(doc, f"{p:016x}", int(c)) for (doc, _), p, c in zip(rows, prints, label)] if math.inf not in label else None
    if want is None:  # the row without an id is alone
        want = [(doc, f"{p:016x}", None if c == math.inf else int(c)) for (doc, _), p, c in zip(rows, prints, label)]
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)


def test_close_fingerprints_in_large_buckets_are_all_connected(spark):
    rng = np.random.default_rng(3)
    near = {int(rng.integers(1 << 40)) for _ in range(3)}
    prints = {base ^ (1 << a) ^ (1 << b) for base in near for a in range(20) for b in range(20, 40)} | near
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    groups = connected_components(simhash_dedup.fingerprint_links(table, block_rows=16)).collect()
    assert len(groups) == len(prints) and len({row.component for row in groups}) == 3


def _line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


@pytest.mark.parametrize("limits", [{}, {"shard_lines": 2}])
def test_repeated_lines_go_from_all_but_the_first_document(docs, rows, limits):
    holders = defaultdict(set)
    for doc, text in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[_line_key(line)].add(doc)
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(_line_key(x)) < 10 or min(holders[_line_key(x)]) == doc]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    out = line_dedup.drop_repeated_lines(docs, **limits)
    assert set(docs.columns) <= set(out.columns)
    got = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in out.collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    assert any(row[3] for row in want)


@pytest.mark.parametrize("bits", [10, 20])
def test_repeated_passages_go_from_all_but_the_first_document(docs, rows, bits):
    split = [(doc, [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]) for doc, text in rows]
    first = {}
    for doc, words in split:
        for n in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[n:n + 13])
            first[window] = min(first.get(window, doc), doc)
    want = []
    for doc, words in split:
        out = set()
        for n in range(len(words) - 12 if doc is not None else 0):
            if first[tuple(words[n:n + 13])] < doc:
                out |= set(range(n, n + 13))
        want.append((doc, len(words), len(out), " ".join(w for n, w in enumerate(words) if n not in out)))
    got = [tuple(row) for row in passage_dedup.remove_repeated_passages(docs, bits=bits).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_passages_of_rows_that_share_an_id(spark):
    """Each text loses its own passages, though short hashes of the two texts agree."""
    passage = [f"p{n}" for n in range(200)]
    low_bits = lambda text: xxhash.xxh64_intdigest(text, 42) % (1 << 15)
    long = " ".join(passage)
    short = next(text for n in itertools.count() if low_bits(text := " ".join(passage[:13]) + f" end{n}") == low_bits(long))
    rows = [(1, long), (7, long), (7, short), (8, short)]
    got = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), bits=16)
    assert sorted(map(tuple, got.collect())) == [
        (1, 200, 0, long), (7, 14, 13, short.split()[-1]), (7, 200, 200, ""), (8, 14, 14, "")]


def test_long_words_are_encoded_as_the_library_does():
    """Long runs without a space, of many alphabets."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        codec = piece_encoding.PieceCodec(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(9)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    han = "".join(map(chr, range(0x4E00, 0x4E80)))
    for alphabet in (base64, han, "ab", "etaoinshrdlu", "aé日😀\n\t", "-=_"):
        text = "".join(rng.choices(alphabet, k=3000))
        want = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert np.frombuffer(codec.encode([text])[0], "<i4").tolist() == want


def test_secrets_are_found_once_per_content_and_rule_version(spark):
    # Made-up credentials.
    texts = ["é password = 'abcdefgh12' and TOKEN:short", "AKIA" + "Z" * 12 + " AKIAX", "0123456789abcdef" * 2 + "g", None, ""]
    versions = spark.createDataFrame([(n, t, "x") for n, t in enumerate([*texts, texts[0]])], "path int, text string, secrets string")
    ledger = new_run_dir(spark, "ledger")
    found = {row.path: [tuple(x) for x in row.secrets] for row in secret_scan.find_secrets(versions, ledger).collect()}
    assert found == {0: [(2, "assign", 24)], 1: [(0, "access", 16)], 2: [(0, "hex", 32)], 3: [], 4: [], 5: [(2, "assign", 24)]}
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == 4
    secret_scan.find_secrets(versions, ledger).count()
    assert spark.read.parquet(ledger).count() == 4
    newer = (*secret_scan.SECRET_RULES[:2], secret_scan.SecretRule("hex", "[0-9a-f]{8,}", 8, version=2))
    again = secret_scan.find_secrets(versions, ledger, rules=newer)
    assert spark.read.parquet(ledger).where("rules = array('hex@2')").count() == 4
    masked = again.select("path", secret_scan.masked(again.text, again.secrets).alias("text")).collect()
    assert {row.path: row.text for row in masked}[0] == "é [secret]' and TOKEN:short"


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["schl", "eit", "ung", "über"], "cc": ["ción", "los", "qu", "ñe"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(60)] + [(None, "aa"), ("x", None)],
                                     "text string, lang string")
    network = language_id.fit_languages(labelled)
    asked = [(lang, text(lang)) for lang in syllables for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !")]
    out = language_id.identify_language(spark.createDataFrame(asked, "want string, text string"), network).collect()
    assert len(out) == len(asked) and all(row.want == row.lang_pred and 0 <= row.score <= 1 for row in out)
    nothing = language_id.fit_languages(labelled.limit(0))
    assert {row.lang_pred for row in language_id.identify_language(labelled, nothing).collect()} == {"und"}


def test_pipeline_corrects_wrong_languages(spark):
    # Made-up texts; the first one has a wrong label on purpose.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["schl", "eit", "ung", "über"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(n, text(lang), lang) for n, lang in enumerate(["aa", "bb"] * 80)]
    rows = [(0, rows[0][1], "bb"), (1, rows[1][1], None), *rows[2:], (999, "12 !", "aa")]
    out = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {row.doc_id: row.lang for row in out.collect()} == {n: ["aa", "bb"][n % 2] for n in range(160)}


def test_packing_cuts_each_document_by_binary_lengths(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    out = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), max_tokens=256).collect()
    assert len({row.sequence_id for row in out}) == len(out)
    assert all(row.length & (row.length - 1) == 0 and row.length <= 256 and row.offset == 0 for row in out)
    got = defaultdict(list)
    for row in sorted(out, key=lambda row: row.start):
        got[row.doc_id].append(row)
    for doc, text in rows:
        if doc != 63:  # this id occurs twice
            want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            assert np.frombuffer(b"".join(bytes(row.ids) for row in got[doc]), "<u4").tolist() == want


def test_pipeline_writes_sequences_in_buckets_of_equal_length(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    files = out.select("length", input_file_name().alias("file")).distinct().collect()
    assert len({row.length for row in files}) > 1
    assert all(f"/length={row.length}/" in row.file for row in files)


def test_pieces_equal_those_of_the_library(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = []
    for doc, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc, len(ids), np.array(ids, "<i4").tobytes(), library.decode(ids)))
    got = [(row.doc_id, row.n_tokens, bytes(row.ids), row.decoded)
           for row in piece_encoding.encode_and_decode(docs, model).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_pieces_of_random_strings():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    codec, library = piece_encoding.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabtheins  ▁=\né€", k=rng.randint(0, 60))) for _ in range(3000)] + ["a" * 3000, "ab" * 999]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in codec.encode(texts)] == library.encode(texts, add_bos=True, add_eos=True)


def test_language_model_scores(spark, docs, rows):
    model = context_mixing.fit(docs)
    got = context_mixing.score(docs, model).collect()
    split = [(doc, (text or "").encode().lower().split() + [b""]) for doc, text in rows]
    counts = Counter(word for _, words in split for word in words)
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted(((doc, len(w), len(w), sum(math.log10(counts[x] + 1) - total for x in w)) for doc, w in split), key=_key)
    have = sorted(((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in got), key=_key)
    assert [row[:3] for row in have] == [row[:3] for row in want]
    assert np.allclose([row[3] for row in have], [row[3] for row in want])
    scores = {row.doc_id: row.score for row in got}
    assert all(-1e6 < score < 0 for score in scores.values())
    assert scores[60] == pytest.approx(scores[5])
    # Different texts have a total probability of one at most.
    single = spark.createDataFrame([(n, chr(n)) for n in range(128) if chr(n).strip() and not chr(n).isupper()] + [(200, "")],
                                   "doc_id long, text string")
    assert sum(10 ** row.score for row in context_mixing.score(single, model).collect()) <= 1


def test_language_model_knows_word_order(spark):
    """Text in the order seen in training is likelier than the same words in another order."""
    rng = random.Random(4)
    phrases = ["red apples fall", "green rivers bend", "old clocks stop", "small birds sing"]
    texts = [(n, " ".join(rng.choices(phrases, k=20))) for n in range(60)]
    model = context_mixing.fit(spark.createDataFrame(texts, "doc_id long, text string"))
    asked = [(0, "red apples fall old clocks stop"), (1, "apples stop red clocks old fall")]
    scores = {row.doc_id: row.score for row in
              context_mixing.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert scores[0] > scores[1] + 3


def test_every_context_has_counts_of_its_own():
    """Zeros and ones after each word beginning equal those counted one by one, group by group."""
    rng = random.Random(6)
    pairs = sorted({(rng.choice([b"a ", b"b "]), bytes(rng.choices(b"xyz\xf0", k=rng.randint(1, 5))) + b" ") for _ in range(400)})
    times = np.array([rng.randint(0, 9) for _ in pairs])
    followed = Counter()
    spell = lambda word: "".join(f"{byte:08b}" for byte in word)
    for (before, word), count in zip(pairs, times.tolist()):
        for n in range(8 * len(word)):
            followed[before, spell(word)[:n + 1]] += count
    first = np.array([n == 0 or pairs[n - 1][0] != before for n, (before, _) in enumerate(pairs)])
    zeros, ones = context_mixing._Bits([word for _, word in pairs], times).followers(first)
    want = [(followed[before, spell(word)[:n] + "0"], followed[before, spell(word)[:n] + "1"])
            for before, word in pairs for n in range(8 * len(word))]
    assert list(zip(zeros.ravel().tolist(), ones.ravel().tolist())) == want


def _vectors():
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(12, 16)):
        rows += [(centre + rng.normal(size=16) * 0.05).tolist() for _ in range(12)]
    rows += [rows[0], [2 * x for x in rows[0]], None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    return [(n, row, None if n == 5 else n % 2) for n, row in enumerate(rows)]


def test_vector_links_and_groups(spark):
    rows = _vectors()
    sound = [v is not None and len(v) > 0 and None not in v and all(map(math.isfinite, v)) and any(v) and label is not None
             for _, v, label in rows]

    def linked(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        return i != j and sound[i] and sound[j] and x == y and len(a) == len(b) \
            and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98

    near = [[j for j in range(len(rows)) if linked(i, j)] for i in range(len(rows))]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (256, 4):
        got = {row.vec_id: tuple(row)[1:] for row in vector_dedup.vector_groups(table, block_rows=block).collect()}
        assert got == {i: (len(near[i]), group[i], group[i] == i) for i in range(len(rows))}
    assert vector_dedup.vector_groups(table.limit(0)).count() == 0


def test_nearest_codes(spark):
    rng = random.Random(8)
    codes = [rng.getrandbits(64) for _ in range(150)]
    codes += [codes[0]] * 20 + [codes[1] ^ 5, codes[1] ^ (1 << 63)]
    signed = [(n, code - (1 << 64) if code >> 63 else code) for n, code in enumerate(codes)] + [(500, None), (None, 7)]
    table = spark.createDataFrame(signed, "id long, code long")
    found = defaultdict(list)
    for row in code_search.nearest_codes(table, table.where("id % 10 = 0"), k=4).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.distance, row.id))
    for query in range(0, len(codes), 10):
        want = sorted(((codes[query] ^ code).bit_count(), n) for n, code in enumerate(codes) if n != query)[:4]
        assert found[query] == want
    few = code_search.nearest_codes(table.where("id < 2"), table.where("id = 0"), k=4)
    assert [row.id for row in few.collect()] == [1]


def test_empty_tables_give_empty_results(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert simhash_dedup.simhash_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none, bits=10).count() == 0
    assert secret_scan.find_secrets(none, new_run_dir(spark, "ledger")).count() == 0
    assert packing.pack_documents(none, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
    assert piece_encoding.encode_and_decode(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    assert context_mixing.score(docs, context_mixing.fit(none)).count() == docs.count()
