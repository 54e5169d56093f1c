"""Cases that a normal landing zone brings: files landed twice over, very old files, odd names."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from eventsignals.jobs import check_jobs, feed_jobs, landing_jobs
from eventsignals.plans import reports
from eventsignals.schema import EVENT_FIELDS
from eventsignals.sources import archives as arc

ROOT = "file:/landing"


def _zipped(name: str, text: str) -> bytes:
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as archive:
        archive.writestr(name, text)
    return made.getvalue()


def _archives(spark, *names: str):
    line = "\t".join(str(n) for n in range(len(EVENT_FIELDS))) + "\n"
    when = dt.datetime(2026, 1, 1)
    rows = [(f"{ROOT}/zip/{n}.zip", when, 100, bytearray(_zipped(n, line))) for n in names]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_an_archive_whose_extracted_file_landed_is_not_loaded_again(spark):
    both, only = "20260101000000.export.CSV", "20260101001500.export.CSV"
    files = spark.createDataFrame([(f"{ROOT}/csv/{both}",), (f"{ROOT}/zip/{both}.zip",)], "path string")
    archives = _archives(spark, both, only)
    rows = arc.archive_events(archives.where(archives.path.isin(arc.unextracted_paths(archives, files)))).collect()
    assert [row.source_file for row in rows] == [only]


def test_only_archives_with_an_open_status_are_opened(spark):
    both, only = "20260101000000.export.CSV", "20260101001500.export.CSV"
    found = _archives(spark, both, only)
    # The first archive's bytes are broken here, which nobody notices as its extracted file landed.
    from pyspark.sql import functions as F
    broken = found.withColumn("content", F.when(F.col("path").contains(both), F.lit(b"no archive"))
                              .otherwise(F.col("content")))
    files = spark.createDataFrame([(f"{ROOT}/csv/{both}",)], "path string")
    got = {row.csv_filename: row.archive_status for row in arc.audit_archives(broken, files).collect()}
    assert got == {both: "already_extracted", only: "ok"}


def test_the_weekly_matrix_takes_any_country_name(spark):
    names = ["St. Lucia", "a`b"]
    spikes = spark.createDataFrame([(dt.date(2026, 1, 5), names[0], 3)],
                                   "week_start_date date, country_name string, event_signal_count long")
    matrix = reports.weekly_matrix(spikes, names)
    assert matrix.columns == ["week_start_date", *names]
    assert tuple(matrix.first())[1:] == (3, 0)


def test_jobs_take_the_parameters_of_a_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    week = landing_jobs.files_per_day(spark, folder, as_of="2026-05-10T00:00:00Z", days=7)
    assert 0 < week.count() <= 8
    assert landing_jobs.inventory_summary(spark, folder, days=1).first() != landing_jobs.inventory_summary(spark, folder).first()
    assert landing_jobs.plan_fetch(spark, folder, limit=2, order="oldest").count() <= 2
    assert landing_jobs.landed_paths(spark, folder, root="file:/nowhere").count() == 0
    assert feed_jobs.top_out_of_scope_codes(spark, folder, n=3).count() == 3
    assert check_jobs.check_no_future_dates(spark, folder, as_of="2020-01-01T00:00:00Z").count() > 0


def test_a_check_adds_its_verdict_to_the_report(spark, data_dir):
    from eventsignals.jobs._common import build
    from eventsignals.plans.quality import REPORT_COLUMNS

    b = build(spark, f"{data_dir}/sf0.001")
    b.record_check("nothing_wrong", spark.createDataFrame([], "id long"))
    b.record_check("one_wrong", spark.createDataFrame([(1,)], "id long"))
    report = b.warehouse.read("quality", "check_results")
    assert report.columns == list(REPORT_COLUMNS)
    assert {row.check_name: (row.violations, row.verdict) for row in report.collect()} == {
        "check_nothing_wrong": (0, "pass"), "check_one_wrong": (1, "fail")}


def test_exports_have_a_header_and_all_rows(spark, data_dir, tmp_path):
    from eventsignals.sources.tables import Warehouse

    rows = spark.range(10).repartition(3)
    for one_file in (True, False):
        target = Warehouse(spark, str(tmp_path / str(one_file))).export_csv(rows, "numbers", one_file=one_file)
        back = spark.read.option("header", True).csv(target)
        assert back.columns == ["id"] and back.count() == 10
