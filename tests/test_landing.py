"""The landing zone listed from the file system and reduced to landed paths."""

from __future__ import annotations

from eventsignals.sources.landing import landed_paths, scan_landing


def test_scan_lists_files_recursively_with_a_name_glob(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "zip").mkdir(parents=True)
    (root / "csv" / "_tmp").mkdir(parents=True)
    (root / "zip" / "20260510120000.export.CSV.zip").write_bytes(b"PK..")
    (root / "csv" / "20260510120000.export.CSV").write_text("x\n")
    (root / "csv" / "20260510121500.export.CSV.part").write_text("partial")
    (root / "csv" / "_tmp" / "20260510123000.export.CSV").write_text("y\n")
    files = scan_landing(spark, str(root), "*.export.CSV*")
    names = sorted(r.path.rsplit("/", 1)[-1] for r in files.collect())
    # Folders starting with "_" (temporary download folders) are not listed.
    assert names == ["20260510120000.export.CSV", "20260510120000.export.CSV.zip",
                     "20260510121500.export.CSV.part"]
    assert set(files.columns) == {"path", "modification_time", "length"}


def test_landed_paths_match_the_glob_on_the_last_segment(spark):
    rows = [("file:/l/zip/a.export.CSV.zip", None, 0), ("file:/l/csv/a.export.CSV", None, 5),
            ("file:/l/csv/a.export.CSV", None, 5), ("file:/other/b.export.CSV.zip", None, 1)]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long")
    got = sorted(r.path for r in landed_paths(files, "file:/l", "*.zip").collect())
    assert got == ["file:/l/zip/a.export.CSV.zip"]
    assert landed_paths(files, "file:/l").count() == 2
