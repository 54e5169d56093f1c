"""Inputs that mix lengths, rule versions and letters that aren't; all of it is made up for the tests."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from eventsignals.llm import language_id, secret_scan, vector_dedup
from eventsignals.session import new_run_dir


def test_vectors_of_several_lengths_keep_all_links(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (3, 4, 8):
        for centre in rng.normal(size=(6, size)):
            rows += [(centre + rng.normal(size=size) * 0.001).tolist() for _ in range(5)]
    table = spark.createDataFrame([(n, row, 1) for n, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    unit = [np.array(row) / np.linalg.norm(row) for row in rows]
    want = {n: sum(len(a) == len(b) and a @ b >= 0.98 for b in unit) - 1 for n, a in enumerate(unit)}
    assert {row.vec_id: row.n_links for row in vector_dedup.vector_groups(table).collect()} == want


def test_findings_of_an_older_rule_are_dropped(spark):
    versions = spark.createDataFrame([("a", "ab12" * 8 + " " + "cd34" * 16 + " password: swordfish1")], "path string, text string")
    ledger = new_run_dir(spark, "ledger")
    kinds = lambda rules: [span.kind for span in secret_scan.find_secrets(versions, ledger, rules=rules).first().secrets]
    assert kinds(secret_scan.SECRET_RULES) == ["hex", "hex", "assign"]
    stricter = [replace(rule, version=2, pattern="[0-9a-f]{64,}", min_chars=64) if rule.kind == "hex" else rule
                for rule in secret_scan.SECRET_RULES]
    assert kinds(stricter) == ["hex", "assign"]
    assert kinds(secret_scan.SECRET_RULES) == ["hex", "hex", "assign"]


def test_numbers_that_look_like_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5, "text string, lang string")
    network = language_id.fit_languages(labelled)
    odd = ["½ ² ①", "Ⅷ", "12_3", "", None, "ʼa", "日本"]
    found = language_id.identify_language(spark.createDataFrame([(text,) for text in odd], "text string"), network).collect()
    assert [row.lang_pred == "und" for row in found] == [True] * 5 + [False] * 2
