"""Warehouse invariants, planted faults for the checks, and partitioning independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsignals.plans import quality
from eventsignals.plans.warehouse import RunConfig, WarehouseBuild
from eventsignals.sources.tables import FeedSnapshot, Warehouse

RUN = RunConfig(as_of="2026-06-01T00:00:00Z")


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    snap = FeedSnapshot(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return WarehouseBuild(snap, wh, RUN)


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_layers_hold_the_same_rows_and_marts_add_up(built):
    n_fact = built.fact.count()
    assert built.raw.count() == built.staged.count() == n_fact > 0
    assert total(built.spikes, "event_signal_count") == n_fact
    assert total(built.event_profile, "event_signal_count") == n_fact
    roles = built.fact.select(F.count("actor1_key") + F.count("actor2_key")).first()[0]
    assert total(built.actor_profile, "actor_event_signal_count") == roles


def test_ranks_run_one_to_n_within_each_country(built):
    for mart, rank in ((built.event_profile, "country_event_rank"),
                       (built.actor_profile, "country_actor_rank")):
        bad = (mart.groupBy("country_key")
               .agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("lo"), F.max(rank).alias("hi"),
                    F.countDistinct(rank).alias("d"))
               .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))))
        assert bad.count() == 0


def test_repartitioned_input_gives_the_same_marts(spark, built, data_dir, tmp_path):
    class Shuffled(FeedSnapshot):
        @property
        def event_export(self):
            return super().event_export.repartition(7, "SOURCEURL")

    other = WarehouseBuild(Shuffled(spark, f"{data_dir}/sf0.001"),
                           Warehouse(spark, str(tmp_path)), RUN)
    for a, b in ((built.spikes, other.spikes), (built.actor_profile, other.actor_profile)):
        keep = [c for c in a.columns if c not in ("avg_tone", "avg_goldstein_scale")]
        assert a.select(keep).exceptAll(b.select(keep)).count() == 0
        assert b.select(keep).exceptAll(a.select(keep)).count() == 0


def violations(report):
    return {r.check_name: r.violations for r in report.collect()}


def test_planted_faults_are_caught(spark, built):
    tables = built.tables()
    clean = violations(quality.quality_report(tables, built.raw, RUN.as_of_date))
    assert len(clean) == 60

    # Made-up faulty rows: a doubled event count with negative mentions, a
    # future day with a wrong week start, and a country pair outside scope.
    fact_row = tables["fact_event_signal"].limit(1).withColumn(
        "event_count", F.lit(2)).withColumn("num_mentions", F.lit(-5))
    staged_row = (tables["stg_events"].limit(1)
                  .withColumn("event_date", F.lit(dt.date(2026, 7, 1)))
                  .withColumn("event_week_start", F.lit(dt.date(2026, 7, 1)))
                  .withColumn("sea_country_name", F.lit("Atlantis")))
    faulty = dict(tables)
    faulty["fact_event_signal"] = tables["fact_event_signal"].unionByName(fact_row)
    faulty["stg_events"] = tables["stg_events"].unionByName(staged_row)
    found = violations(quality.quality_report(faulty, built.raw, RUN.as_of_date))
    for name in ("check_event_count_is_one", "check_non_negative_metrics",
                 "check_no_future_dates", "check_date_derivations",
                 "check_country_scope", "check_layer_row_counts"):
        assert found[name] > clean[name], name


def test_tables_can_be_named_for_sql_users(spark, built):
    built.register_views()
    rows = spark.sql("SELECT count(*) AS n FROM fact_event_signal JOIN dim_country USING (country_key)").first().n
    assert rows == built.fact.count()
