"""Jobs without a SQL statement, checked against brute-force answers in Python."""

from __future__ import annotations

from collections import defaultdict

from eventsignals.jobs import check_jobs, landing_jobs, warehouse_jobs
from eventsignals.jobs._common import build
from eventsignals.sources.archives import audit_archives


def test_ingest_outcome_matches_a_python_count(spark, data_dir):
    for snapshot in ("sf0.001", "odd"):
        folder = f"{data_dir}/{snapshot}"
        b = build(spark, folder)
        manifest = [r.asDict() for r in b.manifest.collect()]
        status = {r.path: r.archive_status
                  for r in audit_archives(b.snapshot.archives, b.snapshot.landing_files).collect()}
        pending = [m for m in manifest if not m["csv_exists"]]
        pending.sort(key=lambda m: (-m["file_datetime_utc"].timestamp(), m["filename"], m["file_url"]))
        chosen = pending[:14]
        downloaded = [m for m in chosen if m["zip_exists"]]
        extracted = [m for m in downloaded
                     if status.get(m["zip_local_path"]) in ("already_extracted", "ok")]
        got = landing_jobs.ingest_outcome(spark, folder).first().asDict()
        assert got == {
            "files_selected": len(chosen), "files_downloaded": len(downloaded),
            "files_extracted": len(extracted),
            "failed_downloads": len(chosen) - len(downloaded),
            "failed_extractions": len(downloaded) - len(extracted),
        }


def test_weekly_country_matrix_matches_the_spike_mart(spark, data_dir):
    folder = f"{data_dir}/odd"
    spikes = warehouse_jobs.regional_spike_monitor(spark, folder).collect()
    want: dict = defaultdict(lambda: defaultdict(int))
    for r in spikes:
        if r.week_start_date is not None and r.country_name is not None:
            want[r.week_start_date][r.country_name] += r.event_signal_count
    matrix = warehouse_jobs.weekly_country_matrix(spark, folder)
    countries = matrix.columns[1:]
    rows = matrix.collect()
    assert len(rows) == len(want)
    for row in rows:
        for c in countries:
            assert row[c] == want[row.week_start_date].get(c, 0)


def test_build_warehouse_reports_sixty_checks(spark, data_dir):
    report = warehouse_jobs.build_warehouse(spark, f"{data_dir}/sf0.001").collect()
    assert len(report) == 60
    assert len({r.check_name for r in report}) == 60
    assert all(r.verdict == ("pass" if r.violations == 0 else "fail") for r in report)
    alone = {r.check_name: r.violations
             for r in check_jobs.quality_report(spark, f"{data_dir}/sf0.001").collect()}
    # The whole run also reads the usable archives, so it has at least as many rows.
    assert alone["not_null_fact_event_signal_event_count"] == 0
