"""Physical plans: broadcasts where promised, single scans, no Python, pushed filters."""

from __future__ import annotations

import re

import pytest

from eventsignals.jobs._common import build
from eventsignals.plans import marts, reports, staging, star
from eventsignals.plans.warehouse import RunConfig, WarehouseBuild
from eventsignals.sources.tables import FeedSnapshot, Warehouse

RUN = RunConfig(as_of="2026-06-01T00:00:00Z")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    return WarehouseBuild(FeedSnapshot(spark, f"{data_dir}/sf0.001"),
                          Warehouse(spark, str(tmp_path_factory.mktemp("plans"))), RUN,
                          store={"fact_event_signal", "mart_regional_spike_monitoring"})


def test_staging_and_fact_never_shuffle_events(built, capsys):
    plan = plan_of(star.fact_events(staging.stage_events(built.raw_plan()), built.dim_country), capsys)
    event_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in event_side
    assert not any(node in plan for node in PYTHON_NODES)


def test_both_actor_roles_come_from_one_scan_of_the_fact(built, capsys):
    plan = plan_of(marts.actor_counts(built.fact), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Generate" in plan and "Union" not in plan


def test_country_filter_reaches_the_mart_scan(built, capsys):
    plan = plan_of(reports.spike_report(built.spikes, "Indonesia"), capsys)
    assert "EqualTo(country_name,Indonesia)" in plan


def test_marts_run_without_python(built, capsys):
    plan = plan_of(marts.spike_monitor(built.fact, built.dim_country), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_the_manifest_reads_listing_and_landing_zone_once(spark, data_dir):
    manifest = build(spark, f"{data_dir}/sf0.001").manifest
    manifest.collect()
    plan = manifest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2


def test_the_report_counts_row_checks_while_the_fact_is_written(spark, data_dir, tmp_path, monkeypatch):
    """Both ways of counting agree; after the build, events are read for repeated keys and references only."""
    from eventsignals.plans import quality

    whole = WarehouseBuild(FeedSnapshot(spark, f"{data_dir}/odd"), Warehouse(spark, str(tmp_path)), RUN)
    whole.materialize()
    observed = whole.row_checks.result()
    counted = quality.count_row_checks(whole.staged, whole.fact, whole.countries, RUN.as_of_date)
    assert sorted(quality.row_check_rows(observed), key=str) == sorted(quality.row_check_rows(counted), key=str)

    scans = []
    collect = quality.collect_parts

    def recorded(parts, parallelism):
        for part in parts:
            scans.extend({name for file in part.inputFiles() for name in ("raw_events", "fact_event_signal") if name in file})
        return collect(parts, parallelism)

    monkeypatch.setattr(quality, "collect_parts", recorded)
    assert whole.quality.count() == 60
    assert scans == ["fact_event_signal"] * 2


def test_top_reports_send_on_the_first_rows_of_each_task_only(built, capsys):
    plan = plan_of(marts.event_profile(built.fact, built.dim_country, built.dim_event_code, top=10), capsys)
    assert "WindowGroupLimit" in plan and "rangepartitioning" not in plan


def test_archive_bytes_never_pass_through_a_join(spark, data_dir, capsys):
    from eventsignals.jobs import landing_jobs

    plan = plan_of(landing_jobs.audit_archives(spark, f"{data_dir}/sf0.001"), capsys)
    assert "MapInPandas" in plan and "Join" not in plan


def test_each_archive_is_unzipped_once(spark, data_dir, tmp_path, capsys):
    with_archives = WarehouseBuild(FeedSnapshot(spark, f"{data_dir}/sf0.001"), Warehouse(spark, str(tmp_path)), RUN,
                                   include_archives=True)
    plan = plan_of(with_archives.raw_plan(), capsys)
    assert "archive_lines" in "".join(with_archives.archive_lines.inputFiles())
    assert not any(node in plan for node in PYTHON_NODES)
