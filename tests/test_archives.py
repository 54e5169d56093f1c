"""Landed archives read in place: statuses, quarantined lines and parsed rows."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

from pyspark.sql import functions as F

from eventsignals.schema import EVENT_FIELDS
from eventsignals.sources.archives import archive_events, audit_archives, line_events, quarantine_malformed_lines

ROOT = "file:/srv/eventfeed/landing"


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def line(event_id: str, extra: int = 0, short: bool = False) -> str:
    fields = [""] * 61
    fields[0] = event_id
    fields[1] = "20260510"
    fields[53] = "ID"
    fields[59] = "20260510120000"
    if short:
        fields = fields[:60]
    fields += ["x"] * extra
    return "\t".join(fields)


def archives_frame(spark):
    """Archives made up for the test, some deliberately broken."""
    good_name = "20260510120000.export.CSV"
    good = "\n".join([line("101"), line("102", short=True), line("103", extra=1), "", line("104")]) + "\n"
    ok = zipped({good_name: good.encode()})
    rows = [
        (f"{ROOT}/zip/{good_name}.zip", ok),
        (f"{ROOT}/zip/20260510121500.export.CSV.zip", ok[: len(ok) // 2]),            # truncated
        (f"{ROOT}/zip/20260510123000.export.CSV.zip", zipped({"other.CSV": b"x"})),  # wrong member
        (f"{ROOT}/zip/20260510124500.export.CSV.zip", zipped({})),                   # no member
        (f"{ROOT}/zip/20260510130000.export.CSV.zip", b""),                          # empty
        (f"{ROOT}/zip/20260510131500.export.CSV.zip", ok),                           # already extracted
    ]
    when = dt.datetime(2026, 5, 20)
    return spark.createDataFrame(
        [(p, when, len(c), bytearray(c)) for p, c in rows],
        "path string, modification_time timestamp, length long, content binary")


def test_audit_gives_each_archive_its_first_matching_status(spark):
    files = spark.createDataFrame(
        [(f"{ROOT}/csv/20260510131500.export.CSV", dt.datetime(2026, 5, 20), 10)],
        "path string, modification_time timestamp, length long")
    got = {r.path.rsplit("/", 1)[-1]: (r.csv_filename, r.archive_status)
           for r in audit_archives(archives_frame(spark), files).collect()}
    assert got == {
        "20260510120000.export.CSV.zip": ("20260510120000.export.CSV", "ok"),
        "20260510121500.export.CSV.zip": ("20260510121500.export.CSV", "bad_zip"),
        "20260510123000.export.CSV.zip": ("20260510123000.export.CSV", "member_missing"),
        "20260510124500.export.CSV.zip": ("20260510124500.export.CSV", "member_missing"),
        "20260510130000.export.CSV.zip": ("20260510130000.export.CSV", "empty"),
        "20260510131500.export.CSV.zip": ("20260510131500.export.CSV", "already_extracted"),
    }


def test_quarantine_keeps_only_non_blank_lines_with_wrong_field_counts(spark):
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_number, r.field_count)
                 for r in quarantine_malformed_lines(archives_frame(spark)).collect())
    # The already-extracted archive holds another file's member, so it is not read.
    name = "20260510120000.export.CSV.zip"
    assert got == [(name, 2, 60), (name, 3, 62)]


def test_archive_events_parse_well_formed_lines_only(spark):
    rows = archive_events(archives_frame(spark)).collect()
    assert sorted(r.GLOBALEVENTID for r in rows) == ["101", "104"]
    r = rows[0]
    assert r.source_file.endswith(".export.CSV") and r.ActionGeo_CountryCode == "ID"
    assert r.Actor1Code is None  # empty fields read as NULL
    assert len(EVENT_FIELDS) == 61


def test_lines_are_split_by_code_that_the_jvm_compiles(spark, capsys):
    lines = spark.createDataFrame([(line("101") + "\r", "a.export.CSV")], "line string, source_file string")
    events = line_events(lines, F.col("source_file"))
    row = events.first()
    assert (row.GLOBALEVENTID, row.ActionGeo_CountryCode, row.SOURCEURL, row.source_file) == ("101", "ID", None, "a.export.CSV")
    capsys.readouterr()
    events.explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets larger methods
