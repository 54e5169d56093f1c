"""Building from a folder of landed files, and reading a warehouse that an earlier run stored."""

from __future__ import annotations

import os
import zipfile

import pytest

from eventsignals.jobs import check_jobs, warehouse_jobs
from eventsignals.schema import EVENT_FIELDS
from eventsignals.sources.landing_folder import NoEventFileError


def event_line(number: int, place: str) -> str:
    """A made-up export line."""
    values = {"GLOBALEVENTID": str(number), "SQLDATE": "20260301", "EventCode": "010", "Actor1Name": 'THE "PRESS',
              "ActionGeo_CountryCode": place, "DATEADDED": "20260301001500"}
    return "\t".join(values.get(name, "") for name in EVENT_FIELDS)


def test_every_file_is_accounted_for(spark, tmp_path):
    for part in ("csv", "zip"):
        os.makedirs(tmp_path / part)
    (tmp_path / "country_lookup.csv").write_text("country_name,fips_code,notes\nThailand,TH,\nVietnam,VM,\n")
    both = "\n".join([event_line(1, "TH"), event_line(1, "TH"), "", "too\tshort", event_line(2, "th"), event_line(3, "VM") + "\tlong"])
    (tmp_path / "csv" / "20260301000000.export.CSV").write_text(both + "\n")
    landed = {
        "20260301000000.export.CSV": ("20260301000000.export.CSV", both),
        "20260301001500.export.CSV": ("20260301001500.export.CSV", event_line(4, "VM") + "\nbroken"),
        "20260301003000.export.CSV": ("another name", event_line(5, "VM")),
    }
    for name, (member, text) in landed.items():
        with zipfile.ZipFile(tmp_path / "zip" / f"{name}.zip", "w") as archive:
            archive.writestr(member, text)
    (tmp_path / "zip" / "20260301004500.export.CSV.zip").write_bytes(b"")
    (tmp_path / "zip" / "20260301010000.export.CSV.zip").write_bytes(b"not an archive")

    found = {tuple(row) for row in warehouse_jobs.build_from_landing_folder(spark, str(tmp_path)).collect()}
    assert found == {
        ("20260301000000.export.CSV", "tsv", 5, 2, 2),
        ("20260301001500.export.CSV", "archive", 2, 1, 1),
        ("20260301003000.export.CSV", "archive", 0, 0, 0),
        ("20260301004500.export.CSV", "archive", 0, 0, 0),
        ("20260301010000.export.CSV", "archive", 0, 0, 0),
    }


def test_an_empty_landing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(NoEventFileError):
        warehouse_jobs.build_from_landing_folder(spark, str(tmp_path))


def test_reports_read_a_stored_warehouse_without_the_feed(spark, data_dir, tmp_path):
    folder, kept = f"{data_dir}/sf0.001", str(tmp_path / "kept")
    first = warehouse_jobs.spike_report(spark, folder, stored_in=kept).collect()
    assert warehouse_jobs.spike_report(spark, "/no/such/feed", stored_in=kept).collect() == first
    # Against itself the stored mart shows no change; an earlier cut of the feed does.
    assert warehouse_jobs.spike_revisions(spark, folder, stored_in=kept).count() == 0
    assert warehouse_jobs.spike_revisions(spark, folder).count() > 0
    assert warehouse_jobs.spike_revisions(spark, folder, stored_before="99").count() == 0


def test_all_verdicts_stand_in_the_report_of_a_kept_warehouse(spark, data_dir, tmp_path):
    folder, kept = f"{data_dir}/sf0.001", str(tmp_path / "kept")
    report = lambda: {row.check_name: row.violations for row in spark.read.parquet(f"{kept}/quality/check_results").collect()}
    check_jobs.check_event_count_is_one(spark, folder, stored_in=kept)
    check_jobs.check_country_scope(spark, folder, stored_in=kept)
    assert report() == {"check_event_count_is_one": 0, "check_country_scope": 0}

    # Single verdicts are no full report, so that is still made; later checks read stored tables only.
    full = {row.check_name: row.violations for row in check_jobs.quality_report(spark, folder, stored_in=kept).collect()}
    assert len(full) == 60 and full["check_no_future_dates"] == 0
    early = check_jobs.check_no_future_dates(spark, "/no/such/feed", as_of="2026-03-01T00:00:00Z", stored_in=kept).count()
    keys = check_jobs.check_fact_keys_unique(spark, "/no/such/feed", stored_in=kept).count()
    assert early > 0
    assert report() == {**full, "check_no_future_dates": early, "check_fact_keys_unique": keys}
