"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from eventsignals.functions.keys import actor_key
from eventsignals.functions.numeric import rounded_ratio, size_mb
from eventsignals.functions.text import clean_text, lenient_double, lenient_int, parse_day, parse_instant
from eventsignals.plans.marts import spike_flag


def one_column(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_unicode_spaces_but_not_tabs(spark):
    got = one_column(spark, ["  a b ", " x　", " ", "", None, "\tq\t", "MiX"], clean_text)
    assert got == ["a b", "x", None, None, None, "\tq\t", "MiX"]


def test_lenient_int_rounds_half_away_and_rejects_junk(spark):
    values = ["4.0", "2.5", "-2.5", "1e2", "n/a", "3000000000", "-1", " 7", "", None]
    assert one_column(spark, values, lenient_int) == [4, 3, -3, 100, None, None, -1, 7, None, None]
    assert one_column(spark, ["3000000000"], lambda c: lenient_int(c, "long")) == [3000000000]


def test_lenient_double(spark):
    assert one_column(spark, ["-3.4375", " 1.5 ", "x", None], lenient_double) == [-3.4375, 1.5, None, None]


def test_parse_day_and_instant(spark):
    days = one_column(spark, ["20260305", " 20260305", "20260230", "2026-03-05", "0", None], parse_day)
    assert days == [dt.date(2026, 3, 5), dt.date(2026, 3, 5), None, None, None, None]
    instants = one_column(spark, ["20260301121500", "20260230000000", "junk"], parse_instant)
    assert instants == [dt.datetime(2026, 3, 1, 12, 15), None, None]


def test_rounded_ratio_rounds_the_computed_double(spark):
    df = spark.createDataFrame([(201, 200), (5, 0), (5, None), (1, 3), (3, 2)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [1.0, None, None, 0.33, 1.5]


def test_size_mb_rounds_half_to_even(spark):
    # 0.125 MiB and 0.375 MiB sit exactly on the half.
    got = one_column(spark, [131072, 393216, None], size_mb, "long")
    assert got == [0.12, 0.38, None]


def test_actor_key_keeps_all_separators_and_needs_a_main_field(spark):
    rows = [("USA", None, None, None, None, None), (None, None, None, None, "GOV", None),
            ("A|B", "C", None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"f{i} string" for i in range(6)))
    got = [r[0] for r in df.select(actor_key([f"f{i}" for i in range(6)])).collect()]
    assert got[0] == hashlib.md5(b"USA|||||").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.md5(b"A|B|C||||").hexdigest()


def test_spike_flag_first_match_wins(spark):
    rows = [(5, None, 5, None), (20, 10, 10, 2.0), (12, 5, 7, 2.4), (9, 4, 5, 2.25),
            (30, 25, 5, 1.2), (3, 0, 3, None)]
    df = spark.createDataFrame(rows, "c long, p long, ch long, r double")
    got = [x[0] for x in df.select(spike_flag(F.col("c"), F.col("p"), F.col("ch"), F.col("r"))).collect()]
    assert got == ["No prior week", "Possible spike", "Possible spike", "Normal / monitor",
                   "Normal / monitor", "Normal / monitor"]
