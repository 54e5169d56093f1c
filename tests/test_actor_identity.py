"""One identity per actor, on planted spellings and partial records."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventsignals.functions.keys import actor_key
from eventsignals.jobs import warehouse_jobs
from eventsignals.operators.components import linked_groups
from eventsignals.plans.actor_identity import resolve_actors
from eventsignals.plans.star import ACTOR_FIELDS

#: Made-up records: (identity, code, name, country, type1, type2, type3).
ACTORS = [
    ("council", "THAGOV", "BANGKOK COUNCIL", "THA", "GOV", None, None),
    ("council", "THAGOV", "Council, Bangkok", "THA", "GOV", None, None),
    ("council", "THAGOV", "BANGKOK COUNCL", "THA", "GOV", None, None),
    ("council", None, "BANGKOK-COUNCIL", "THA", "GOV", None, None),
    ("council", "THAGOV", "BANGKOK COUNCIL", None, None, None, None),
    ("council", None, "BANGKOK COUNCIL", None, None, None, None),
    ("council", None, "bangkok council", None, "GOV", None, None),
    ("vietnamese council", "VNMGOV", "BANGKOK COUNCILS", "VNM", "GOV", None, None),
    ("police tha", "THACOP", "POLICE", "THA", "COP", None, None),
    ("police vnm", "VNMCOP", "POLICE", "VNM", "COP", None, None),
    ("police", "COP", "POLICE", None, "COP", None, None),
    ("police of some country", None, "POLICE", None, None, None, None),
    ("fleet", "PHLMILGOV", "NORTHERN FLEET", "PHL", "MIL", "GOV", None),
    ("fleet", "PHLGOVMIL", "NORTHERN FLEET", "PHL", "GOV", "MIL", None),
    ("fleet", "PHLMIL", "NORTHERN FLEET", "PHL", "MIL", None, None),
    ("fleet", "PHLMILGOV", None, "PHL", "MIL", "GOV", None),
    ("brigade 1", "PHLREB", "BRIGADE 1", "PHL", "REB", None, None),
    ("brigade 2", "PHLREB", "BRIGADE 2", "PHL", "REB", None, None),
    ("some rebels", "PHLREB", None, "PHL", "REB", None, None),
    ("un", "LAOIGO", "A|B", "LAO", "IGO", None, None),
    ("ab", "LAOIGO", "AC", "LAO", "IGO", None, None),
    ("burmese", "MMRMED", "မြန်မာ သတင်း", "MMR", "MED", None, None),
    ("burmese", "MMRMED", "သတင်း မြန်မာ", "MMR", "MED", None, None),
    ("nameless", None, "!?", None, "BUS", None, None),
]


def _records(spark, rows):
    fields = [f"actor_{field}" for field in ACTOR_FIELDS]
    schema = "planted string, " + ", ".join(f"{field} string" for field in fields) + ", actor_event_signal_count long"
    return spark.createDataFrame(rows, schema).withColumn("actor_key", actor_key(fields))


def test_planted_spellings_and_partial_records(spark):
    planted = _records(spark, [(*row, n) for n, row in enumerate(ACTORS, 1)])
    found = resolve_actors(planted.drop("planted"))
    groups = defaultdict(set)
    for row in found.join(planted.select("actor_key", "planted"), "actor_key").collect():
        groups[row.identity_key].add(row.planted)
        assert row.planted != "council" or (row.identity_record_count, row.identity_event_signal_count) == (7, 28)
    assert sorted(map(sorted, groups.values())) == sorted([name] for name in {row[0] for row in ACTORS})
    assert found.count() == len(ACTORS)


def test_no_actor_and_one_actor(spark):
    empty = _records(spark, [])
    assert resolve_actors(empty.drop("planted")).count() == 0
    one = _records(spark, [("x", None, "SOMEONE", None, None, None, None, 3)])
    assert [(r.actor_key == r.identity_key, r.identity_record_count) for r in resolve_actors(one.drop("planted")).collect()] \
        == [(True, 1)]


def test_many_countries_share_a_name_without_forming_pairs(spark):
    rows = [(str(n), f"C{n:02}COP", "POLICE", f"C{n:02}", "COP", None, None, 1) for n in range(100)]
    assert resolve_actors(_records(spark, rows).drop("planted")).select("identity_key").distinct().count() == 100


def test_linked_groups_of_chains_and_stars(spark):
    links = [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)] + [("s000", f"s{n:03}") for n in range(1, 50)] + [("x", "x")]
    random.Random(1).shuffle(links)
    got = dict(linked_groups(spark.createDataFrame(links, "a string, b string"), "a", "b").collect())
    assert got == {**{f"c{n:03}": "c000" for n in range(201)}, **{f"s{n:03}": "s000" for n in range(50)}}


def test_every_actor_of_the_feed_has_one_identity(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = warehouse_jobs.resolve_actors(spark, folder)
    keys = [row.actor_key for row in found.collect()]
    assert sorted(keys) == sorted(r.actor_key for r in warehouse_jobs.dim_actor(spark, folder).select("actor_key").distinct().collect())
    assert found.where(F.col("identity_key").isNull()).count() == 0
