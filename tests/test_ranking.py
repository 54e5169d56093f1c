"""Ranks, shares and period change against brute-force answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventsignals.operators.ranking import ordinal_within, period_change, share_of_group, top_within


def test_ordinal_within_equals_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds about a third of the rows; NULL is a group too.
    rows = [(rnd.choice(["hot"] * 5 + ["a", "b", "c", "d", "e", "f", "g", "h", "i", None]),
             rnd.randint(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(13)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.id): r.pos for r in ordinal_within(df, ["g"], order, "pos").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): r.pos for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert got == want


def test_share_of_group_uses_the_whole_group(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5), (None, 3), (None, 1)], "g string, n long")
    got = {(r.g, r.n): r.s for r in share_of_group(df, ["g"], "n", "s", places=4).collect()}
    assert got == {("x", 1): 0.3333, ("x", 2): 0.6667, ("y", 5): 1.0, (None, 3): 0.75, (None, 1): 0.25}


def test_period_change_skips_gaps_and_sorts_null_last(spark):
    import datetime as dt
    d = dt.date
    rows = [(1, d(2026, 3, 2), 10), (1, d(2026, 3, 16), 25), (1, None, 4), (2, d(2026, 3, 9), 0),
            (2, d(2026, 3, 16), 7)]
    df = spark.createDataFrame(rows, "k long, wk date, n long")
    out = period_change(df, ["k"], "wk", "n", "prev", "chg", "ratio").collect()
    got = {(r.k, r.wk): (r.prev, r.chg, r.ratio) for r in out}
    assert got == {(1, d(2026, 3, 2)): (None, 10, None), (1, d(2026, 3, 16)): (10, 15, 2.5),
                   (1, None): (25, -21, 0.16), (2, d(2026, 3, 9)): (None, 0, None),
                   (2, d(2026, 3, 16)): (0, 7, None)}


@pytest.mark.parametrize("n", [1, 3, 2000])
def test_first_of_each_group_as_in_the_full_ranking(spark, n):
    rows = [("x" if i % 3 else None, i % 7, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(9)
    order = [F.col("v").desc(), F.col("id").asc()]
    want = {tuple(r) for r in ordinal_within(df, ["g"], order, "pos").where(F.col("pos") <= n).collect()}
    assert {tuple(r) for r in top_within(df, ["g"], order, n, "pos").collect()} == want
