"""Hand-computed cases: spike rule, staging, actors and profiles, listing, planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsignals.operators import checks
from eventsignals.plans import inventory, marts, staging, star
from eventsignals.schema import EVENT_FIELDS

D = dt.date
LOOKUP = [("Indonesia", "ID", None), ("Singapore", "SN", None), ("Malaysia", "MY", None)]


def lookup_frame(spark):
    return spark.createDataFrame(LOOKUP, "country_name string, fips_code string, notes string")


def countries(spark):
    return star.dim_country(staging.stage_countries(lookup_frame(spark)))


def test_spike_rule(spark):
    weeks = [(D(2024, 1, 1), 12), (D(2024, 1, 8), 4), (D(2024, 1, 15), 9), (D(2024, 1, 22), 5),
             (D(2024, 2, 5), 10), (D(2024, 2, 12), 200), (D(2024, 2, 19), 201),
             (D(2024, 2, 26), 211), (D(2024, 3, 4), 220)]
    weekly = spark.createDataFrame([(1, w, n) for w, n in weeks],
                                   "country_key long, week_start_date date, event_signal_count long")
    for c in ("conflict_signal_count", "public_safety_signal_count", "total_mentions",
              "total_sources", "total_articles"):
        weekly = weekly.withColumn(c, F.lit(0).cast("long"))
    weekly = (weekly.withColumn("avg_tone", F.lit(None).cast("double"))
              .withColumn("avg_goldstein_scale", F.lit(None).cast("double")))
    rows = marts.spikes_from_weekly(weekly, countries(spark)).orderBy("week_start_date").collect()
    got = [(r.previous_week_event_signal_count, r.week_on_week_change, r.week_on_week_ratio,
            r.spike_flag) for r in rows]
    assert got == [
        (None, 12, None, "No prior week"), (12, -8, 0.33, "Normal / monitor"),
        (4, 5, 2.25, "Normal / monitor"), (9, -4, 0.56, "Normal / monitor"),
        (5, 5, 2.0, "Possible spike"), (10, 190, 20.0, "Possible spike"),
        (200, 1, 1.0, "Normal / monitor"), (201, 10, 1.05, "Possible spike"),
        (211, 9, 1.04, "Normal / monitor")]
    assert {r.country_name for r in rows} == {"Indonesia"}


def feed_rows(spark, rows: list[dict]):
    """Made-up feed rows from dictionaries of the fields that matter (the rest empty)."""
    full = []
    for i, fields in enumerate(rows):
        base = {f: None for f in EVENT_FIELDS}
        base.update({"GLOBALEVENTID": str(1000 + i), "SQLDATE": "20240110", "EventCode": "010",
                     "EventRootCode": "01", "ActionGeo_CountryCode": "ID",
                     "DATEADDED": "20240110120000"})
        base.update(fields)
        full.append(tuple(base[f] for f in EVENT_FIELDS) + ("20240110120000.export.CSV",))
    schema = ", ".join(f"{f} string" for f in EVENT_FIELDS) + ", source_file string"
    return spark.createDataFrame(full, schema)


def raw_rows(spark, rows: list[dict]):
    """The same rows once loaded."""
    feed = feed_rows(spark, rows)
    return staging.load_raw(feed, lookup_frame(spark), "2024-02-01T00:00:00Z")


def test_staging_cases(spark):
    raw = raw_rows(spark, [
        {"SQLDATE": "20230101", "NumMentions": "4.0", "QuadClass": "3", "EventRootCode": "14",
         "Actor1Name": "   "},
        {"SQLDATE": "20240230", "NumMentions": "2.5", "QuadClass": "9", "EventRootCode": "15",
         "Actor1Name": " POLICE "},
        {"NumMentions": "n/a", "QuadClass": "", "EventRootCode": "20"},
        {"NumMentions": "3000000000", "EventRootCode": ""},
    ])
    rows = staging.stage_events(raw).orderBy("global_event_id").collect()
    assert (rows[0].event_date, rows[0].event_week_start, rows[0].event_month_start) == (
        D(2023, 1, 1), D(2022, 12, 26), D(2023, 1, 1))
    assert (rows[1].event_date, rows[1].event_week_start, rows[1].event_month_start) == (None, None, None)
    assert [r.num_mentions for r in rows] == [4, 3, None, None]
    assert [r.actor1_name for r in rows[:2]] == [None, "POLICE"]
    assert {r.event_code for r in rows} == {"010"}
    assert [(r.quad_class_label, r.is_conflict_quad) for r in rows[:3]] == [
        ("Verbal Conflict", True), ("Unknown", False), ("Unknown", False)]
    assert [r.is_public_safety_signal for r in rows] == [True, False, True, False]


def test_actor_keys_and_profiles(spark):
    raw = raw_rows(spark, [
        {"Actor1Code": "GOV", "Actor1Name": "POLICE", "Actor1CountryCode": "IDN",
         "Actor1Type1Code": "COP", "ActionGeo_CountryCode": "SN"},
        {"Actor1Name": "POLICE", "Actor2Name": "POLICE", "ActionGeo_CountryCode": "SN"},
        {"Actor1Type2Code": "GOV", "ActionGeo_CountryCode": "SN"},
        *[{"EventCode": "190"}] * 3, *[{"EventCode": "010"}] * 3, {"EventCode": "042"},
    ])
    staged = staging.stage_events(raw)
    dims = star.dim_actor(staged).collect()
    keys = {(r.actor_code, r.actor_name): r.actor_key for r in dims}
    assert keys[("GOV", "POLICE")] == "9a8b8bc4203286d40a836979d530dc96"
    assert keys[(None, "POLICE")] == "5a3862191b113b90173012e5ac1a9c76"
    assert len(dims) == 2  # the type2-only actor has no key and no row
    fact = star.fact_events(staged, countries(spark))
    actor_rows = marts.actor_profile(fact, countries(spark), star.dim_actor(staged)).orderBy(
        "country_actor_rank").collect()
    police = [(r.actor_position, r.actor_event_signal_count, r.country_actor_rank)
              for r in actor_rows if r.actor_key == keys[(None, "POLICE")]]
    assert police == [("Actor 1", 1, 2), ("Actor 2", 1, 3)]
    assert actor_rows[0].actor_key == keys[("GOV", "POLICE")]
    events = (marts.event_profile(fact, countries(spark), star.dim_event_code(staged))
              .where(F.col("country_name") == "Indonesia").orderBy("country_event_rank").collect())
    assert [(r.event_code_key, r.share_of_country_events) for r in events] == [
        ("010", 0.4286), ("190", 0.4286), ("042", 0.1429)]


def test_all_null_measures(spark):
    raw = raw_rows(spark, [{"NumMentions": "n/a", "AvgTone": "x"}, {"NumMentions": None}])
    fact = star.fact_events(staging.stage_events(raw), countries(spark))
    row = marts.weekly_signals(fact).first()
    assert (row.total_mentions, row.avg_tone) == (0, None)


def test_listing_line(spark):
    lines = spark.createDataFrame(
        [("131072 9f3c http://feed.example/20240115101500.export.CSV.zip",),
         ("http://feed.example/20240115103000.export.CSV.zip",), ("",),
         ("1 2 http://feed.example/20240115104500.export.csv.zip",),
         ("1 2 http://feed.example/latest.export.CSV.zip",)], "line string")
    parsed = inventory.parse_listing(lines).orderBy("file_datetime_utc").collect()
    assert len(parsed) == 2
    first = parsed[0]
    assert (first.file_date, first.file_hour, first.file_minute) == ("2024-01-15", 10, 15)
    assert (first.size_field_1_bytes, first.size_field_1_mb, first.size_field_2_bytes) == (
        131072, 0.12, None)
    assert parsed[1].size_field_1_bytes is None
    assert inventory.parse_listing(lines, min_tokens=3).count() == 1
    window = inventory.rolling_window(
        inventory.parse_listing(lines), "2024-01-25T10:15:00Z", 10).count()
    assert window == 2  # the first file sits exactly on the window start


@pytest.fixture(scope="module")
def staged_pair(spark):
    """Two staged rows and their fact rows, to plant faults in."""
    raw = raw_rows(spark, [{"ActionGeo_CountryCode": "SN"}, {"ActionGeo_CountryCode": "SN"}])
    staged = staging.stage_events(raw)
    return staged, star.fact_events(staged, countries(spark))


def test_planted_faults(spark, staged_pair):
    staged, fact = staged_pair
    as_of = D(2024, 2, 1)
    # C1: a NULL event code fails; a NULL tone is not checked.
    assert checks.null_counts(staged.withColumn("event_code", F.lit(None).cast("string")),
                              ["event_code"]).count() == 1
    assert checks.null_counts(staged.withColumn("avg_tone", F.lit(None).cast("double")),
                              ["event_code"]).count() == 0
    # C2: a repeated id fails; two NULL ids pass.
    assert checks.duplicate_values(fact.withColumn("global_event_id", F.lit(7).cast("long")),
                                   ["global_event_id"]).count() == 1
    assert checks.duplicate_values(fact.withColumn("global_event_id", F.lit(None).cast("long")),
                                   ["global_event_id"]).count() == 0
    # C3: a key absent from the dimension fails; a NULL key passes.
    dates = star.dim_date(staged)
    assert checks.missing_references(fact.withColumn("date_key", F.lit(20990101)),
                                     {"date_key": (dates, "date_key")}).count() == 1
    assert checks.missing_references(fact.withColumn("date_key", F.lit(None).cast("int")),
                                     {"date_key": (dates, "date_key")}).count() == 0
    # C4: an empty mart fails; a one-row mart passes.
    assert checks.empty_tables({"m": fact.limit(0), "n": fact.limit(1)}).count() == 1
    # C5: a week start moved by a day fails; a NULL date passes.
    moved = staged.withColumn("event_week_start", F.date_add("event_week_start", 1))
    assert checks.date_derivation_mismatches(moved).count() == 2
    assert checks.date_derivation_mismatches(
        moved.withColumn("event_date", F.lit(None).cast("date"))).count() == 0
    # C6: a removed fact row fails; equal counts pass.
    assert checks.layer_count_mismatch({"a": staged, "b": fact.limit(1)}).count() == 1
    assert checks.layer_count_mismatch({"a": staged, "b": fact}).count() == 0
    # C7: event_count 2 fails; 1 passes.
    assert checks.not_equal_to(fact.withColumn("event_count", F.lit(2)), "event_count", 1,
                               "event_signal_key").count() == 2
    assert checks.not_equal_to(fact, "event_count", 1, "event_signal_key").count() == 0
    # C8: the day after as_of fails; as_of itself passes.
    assert checks.future_dates(staged.withColumn("event_date", F.lit(D(2024, 2, 2))), as_of).count() == 2
    assert checks.future_dates(staged.withColumn("event_date", F.lit(as_of)), as_of).count() == 0
    # C9: num_sources -1 fails; 0 or NULL passes.
    assert checks.negative_metrics(fact.withColumn("num_sources", F.lit(-1))).count() == 2
    assert checks.negative_metrics(fact.withColumn("num_sources", F.lit(0))).count() == 0
    # C10: Singapore with MY fails, and so does a NULL code; Singapore with SN passes.
    scope = staging.stage_countries(lookup_frame(spark))
    assert checks.pairs_outside(staged.withColumn("action_geo_country_code", F.lit("MY")), scope).count() == 2
    assert checks.pairs_outside(staged.withColumn("action_geo_country_code",
                                                  F.lit(None).cast("string")), scope).count() == 2
    assert checks.pairs_outside(staged, scope).count() == 0


def test_actors_that_share_a_key_give_one_spike_driver(spark):
    """Made-up names that hold the key's separator: both actors have the key of ``|a|b|c|||``."""
    from eventsignals.plans.explain_spikes import spike_drivers

    rows = [{"Actor1Name": "a|b", "Actor1CountryCode": "c", "SQLDATE": "20240117"}] * 12
    rows += [{"Actor1Name": "a", "Actor1CountryCode": "b|c", "SQLDATE": "20240117"}] * 3 + [{"SQLDATE": "20240110"}] * 2
    staged = staging.stage_events(raw_rows(spark, rows))
    fact = star.fact_events(staged, countries(spark))
    actors = star.dim_actor(staged)
    keys = [row.actor_key for row in actors.collect()]
    assert len(keys) == 2
    found = spike_drivers(fact, marts.spike_monitor(fact, countries(spark)), actors).where("driver_type = 'actor'").collect()
    assert len({r.driver_value for r in found}) == len(found)
    assert sum(r.event_signal_change for r in found) == 13


def test_previews_break_ties_by_the_whole_row(spark):
    from eventsignals.plans.feed_checks import preview_feed_rows

    ids = ["7", "007", " 7", "12", "x", None, "3"]
    feed = feed_rows(spark, [{"GLOBALEVENTID": i, "SOURCEURL": str(n)} for n, i in enumerate(ids)])
    first = lambda n: [row.GLOBALEVENTID for row in preview_feed_rows(feed, n).collect()]
    assert first(2) == ["3", " 7"] and first(4) == ["3", " 7", "007", "7"]
    assert first(6) == ["3", " 7", "007", "7", "12", None] and len(first(20)) == 7


def test_counts_beyond_the_int_range_are_null(spark):
    from eventsignals.plans.feed_checks import country_summary

    feed = feed_rows(spark, [{"NumMentions": "3000000000"}, {"NumMentions": " 7"}, {"NumMentions": "4.0"}])
    assert country_summary(feed, lookup_frame(spark)).first().spark_total_mentions == 7
