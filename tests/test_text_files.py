"""Extracted TSV exports and their ZIP archives read to the same rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from eventsignals.plans.staging import NoReadyFileError, load_raw_files
from eventsignals.sources.archives import archive_events
from eventsignals.sources.text_files import read_event_files, read_listing, read_lookup

NAME = "20260510120000.export.CSV"


def line(event_id: str, country: str = "RP", n_fields: int = 61) -> str:
    fields = [""] * 61
    fields[0], fields[1], fields[53] = event_id, "20260510", country
    # A made-up actor name with a quote and a bar, which must stay as text.
    fields[6] = 'The "Front" | North'
    fields[59] = "20260510120000"
    fields = (fields + ["extra"] * 5)[:n_fields]
    return "\t".join(fields)


TEXT = "\n".join([line("1"), line("2", n_fields=60), line("3", "SN"), line("4", n_fields=62),
                  line("5", " SN")]) + "\n"


def test_tsv_and_zip_give_the_same_rows(spark, tmp_path):
    tsv = tmp_path / NAME
    tsv.write_text(TEXT, encoding="utf-8")
    from_tsv = read_event_files(spark, str(tsv))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(NAME, TEXT)
    archives = spark.createDataFrame(
        [(f"file:/landing/zip/{NAME}.zip", dt.datetime(2026, 5, 10), len(buf.getvalue()),
          bytearray(buf.getvalue()))],
        "path string, modification_time timestamp, length long, content binary")
    from_zip = archive_events(archives)
    assert sorted(r.GLOBALEVENTID for r in from_tsv.collect()) == ["1", "3", "5"]
    assert from_tsv.exceptAll(from_zip).count() == 0 and from_zip.exceptAll(from_tsv).count() == 0
    # Counting must not keep malformed lines, whatever columns are selected.
    assert from_tsv.select("GLOBALEVENTID").count() == 3
    assert from_tsv.first().Actor1Name == 'The "Front" | North'
    assert {r.source_file for r in from_tsv.collect()} == {NAME}


def test_raw_load_of_files_scopes_untrimmed_codes(spark, tmp_path):
    tsv = tmp_path / NAME
    tsv.write_text(TEXT, encoding="utf-8")
    lookup_csv = tmp_path / "lookup.csv"
    lookup_csv.write_text("country_name,fips_code,notes\nPhilippines,RP,\nSingapore,SN,\n")
    lookup = read_lookup(spark, str(lookup_csv))
    raw = load_raw_files(spark, [str(tsv)], lookup, "2026-06-01T00:00:00Z")
    got = sorted((r.GLOBALEVENTID, r.sea_country_name) for r in raw.collect())
    assert got == [("1", "Philippines"), ("3", "Singapore")]
    with pytest.raises(NoReadyFileError):
        load_raw_files(spark, [], lookup, "2026-06-01T00:00:00Z")


def test_listing_lines(spark, tmp_path):
    listing = tmp_path / "masterfilelist.txt"
    listing.write_text("10 abc http://x.example/20260510120000.export.CSV.zip\n\n")
    assert [r.line for r in read_listing(spark, str(listing)).where(F.col("line") != "").collect()] == [
        "10 abc http://x.example/20260510120000.export.CSV.zip"]
