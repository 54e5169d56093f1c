"""A kept warehouse takes in new files and ends as a full build would leave it."""

from __future__ import annotations

import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F
from eventsignals.jobs import warehouse_jobs
from eventsignals.schema import EVENT_FIELDS
from eventsignals.sources.tables import Warehouse


def line(number: int, day: str, place: str = "TH", code: str = "010", actor: str = "PRESS") -> str:
    """A made-up export line."""
    values = {"GLOBALEVENTID": str(number), "SQLDATE": day, "EventCode": code, "EventRootCode": code[:2], "QuadClass": "1",
              "Actor1Name": actor, "NumMentions": "2", "AvgTone": "1.5", "ActionGeo_CountryCode": place,
              "DATEADDED": "20260301001500"}
    return "\t".join(values.get(name, "") for name in EVENT_FIELDS)


FIRST, LATE, ZIPPED, BROKEN = (f"2026030{n}000000.export.CSV" for n in (3, 1, 4, 5))


@pytest.fixture
def root(tmp_path):
    folder = tmp_path / "landing"
    for part in ("csv", "zip"):
        os.makedirs(folder / part)
    (folder / "country_lookup.csv").write_text("country_name,fips_code,notes\nThailand,TH,\nVietnam,VM,\n")
    (folder / "csv" / FIRST).write_text("\n".join([line(1, "20260303"), line(2, "20260302", code="190"), "short"]) + "\n")
    (folder / "zip" / f"{BROKEN}.zip").write_bytes(b"cut off")
    return folder


def _more_files(root):
    """An older file with a repeated event, an archive, and the whole text of an archive that was damaged."""
    (root / "csv" / LATE).write_text("\n".join([line(1, "20260303"), line(3, "20260223", "VM", actor="A|B")]) + "\n")
    with zipfile.ZipFile(root / "zip" / f"{ZIPPED}.zip", "w") as archive:
        archive.writestr(ZIPPED, "\n".join([line(4, "20260224", code="190"), "too\tshort", line(5, "20260304", "XX")]))
    (root / "csv" / BROKEN).write_text(line(6, "20260305", "VM") + "\n")


def test_a_kept_build_takes_in_what_a_snapshot_has_gained(spark, data_dir, tmp_path):
    whole, part, kept = f"{data_dir}/sf0.001", str(tmp_path / "part"), str(tmp_path / "kept")
    names = [f"{table}.parquet" for table in ("archives", "landing_files", "feed_listing", "country_lookup")]
    os.mkdir(part)
    for name in names:
        os.symlink(f"{whole}/{name}", f"{part}/{name}")
    events = spark.read.parquet(f"{whole}/event_export.parquet")
    files = [r.source_file for r in events.select("source_file").distinct().orderBy("source_file").collect()]
    events.where(F.col("source_file") != files[0]).write.parquet(f"{part}/event_export.parquet")
    before = warehouse_jobs.build_warehouse(spark, part, stored_in=kept).count()
    after = {r.check_name: r.violations for r in warehouse_jobs.build_warehouse(spark, whole, stored_in=kept).collect()}
    assert before == len(after) == 60
    assert after == {r.check_name: r.violations for r in warehouse_jobs.build_warehouse(spark, whole).collect()}
    loads = Warehouse(spark, kept).find("metadata", "loaded_files", keep_batch=True).where("batch_id = 1 AND lines_read > 0")
    assert [r.source_file for r in loads.collect()] == files[:1]
