"""Landed ZIP archives read in place, without extracting them to disk.

Spark has no ZIP codec and an archive cannot be split, so archives are spread
across tasks (one row per archive, as produced by the ``binaryFile`` source)
and each task opens its archives in memory with :mod:`zipfile` inside
``mapInPandas``.  Member lines are yielded in bounded chunks, and everything
after the unzip (field splitting, typing, scoping) runs as built-in Spark
expressions.

Archive bytes travel to Python in Arrow batches; keep
``spark.sql.execution.arrow.maxBytesPerBatch`` well below executor memory when
archives are large.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name
from eventsignals.schema import EVENT_FIELDS, FIELD_COUNT, SOURCE_FILE

OK = "ok"
ALREADY_EXTRACTED = "already_extracted"
EMPTY = "empty"
BAD_ZIP = "bad_zip"
MEMBER_MISSING = "member_missing"

#: Lines handed back to Spark per Arrow batch when reading members.
LINES_PER_BATCH = 50_000

_INSPECT_SCHEMA = "path string, csv_filename string, archive_status string"

# Executors need not have this package installed: the archive readers below
# travel with each task by value, together with the helpers they call.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_LINE_SCHEMA = "path string, line_number long, field_count int, line string"


def expected_member(path: str) -> str:
    """The member an archive should hold: its file name without ``.zip``."""
    name = path.rsplit("/", 1)[-1]
    return name[:-4] if name.endswith(".zip") else name


def _open_member(content: bytes, member: str) -> tuple[str, bytes]:
    """Status of one archive (``ok``, ``empty``, ``bad_zip`` or ``member_missing``) and its member's text.

    The member is decompressed once, to its end, which also checks the stored
    CRC.  An export covers 15 minutes, so its text fits in memory.
    """
    if content is None or len(content) == 0:
        return EMPTY, b""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if member not in archive.namelist():
                return MEMBER_MISSING, b""
            return OK, archive.read(member)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError, KeyError,
            NotImplementedError, RuntimeError, zlib.error):
        return BAD_ZIP, b""


def _inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open the archives whose status is still null."""
    for batch in batches:
        statuses = [known if isinstance(known, str) else _open_member(content, expected_member(path))[0]
                    for path, known, content in zip(batch["path"], batch["archive_status"], batch["content"])]
        yield pd.DataFrame({"path": batch["path"], "csv_filename": batch["csv_filename"], "archive_status": statuses})


def _line_chunks(path: str, lines: list[str], first: int) -> pd.DataFrame:
    return pd.DataFrame({
        "path": [path] * len(lines),
        "line_number": range(first, first + len(lines)),
        "field_count": [line.count("\t") + 1 for line in lines],
        "line": lines,
    })


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream each usable member's lines in bounded chunks (the text is never held whole)."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            status, data = _open_member(content, expected_member(path))
            if status != OK:
                continue
            text = io.TextIOWrapper(io.BytesIO(data), encoding="utf-8", errors="replace", newline="\n")
            chunk: list[str] = []
            first = 1
            for line in text:
                chunk.append(line[:-1] if line.endswith("\n") else line)
                if len(chunk) == LINES_PER_BATCH:
                    yield _line_chunks(path, chunk, first)
                    first += len(chunk)
                    chunk = []
            if chunk:
                yield _line_chunks(path, chunk, first)


def _extracted_path() -> Column:
    """Where an archive's extracted file lies: ``/csv/`` for ``/zip/`` and no ``.zip``."""
    return F.regexp_replace(F.regexp_replace(F.col("path"), "/zip/", "/csv/"), r"\.zip$", "")


def unextracted_paths(archives: DataFrame, files: DataFrame) -> list[str]:
    """Paths of the archives whose extracted file has not landed: one short text per archive."""
    landed = files.select(F.col("path").alias("_landed_path")).distinct()
    return [row.path for row in archives.select("path").join(
        landed, _extracted_path() == F.col("_landed_path"), "left_anti").collect()]


def audit_archives(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Give each landed archive a status (``path, csv_filename, archive_status``).

    First match wins: ``already_extracted`` when the landing zone holds the
    extracted file (the path with ``/zip/`` replaced by ``/csv/`` and
    ``.zip`` dropped); ``empty`` for zero length; ``bad_zip`` when the bytes
    are not a readable ZIP; ``member_missing`` when no member has the
    expected name; else ``ok``.  Paths decide which archives are opened, so
    no archive's bytes pass through a join.  One bad archive never stops the others.
    """
    opened = F.col("path").isin(unextracted_paths(archives, files))
    marked = archives.select(
        "path", F.regexp_replace(base_name(F.col("path")), r"\.zip$", "").alias("csv_filename"),
        F.when(~opened, ALREADY_EXTRACTED).when(F.col("length") == 0, EMPTY).alias("archive_status"),
        F.when(opened & (F.col("length") > 0), F.col("content")).alias("content"))
    return marked.mapInPandas(_inspect, _INSPECT_SCHEMA)


def member_lines(archives: DataFrame) -> DataFrame:
    """Every line of each usable archive's expected member.

    ``path, line_number`` (1-based), ``field_count`` (tab-separated fields)
    and ``line``.  Lines are split on newline; a final empty piece after
    the last newline is not a line, and a trailing carriage return is
    dropped.
    """
    return archives.select("path", "content").mapInPandas(_member_lines, _LINE_SCHEMA)


def malformed(lines: DataFrame) -> DataFrame:
    """Non-blank member lines whose field count is not 61."""
    blank = F.col("line").rlike(r"^\s*$")
    return lines.where((F.col("field_count") != FIELD_COUNT) & ~blank)


def quarantine_malformed_lines(archives: DataFrame) -> DataFrame:
    """The malformed lines of all usable archives."""
    return malformed(member_lines(archives))


def line_events(lines: DataFrame, source_file: Column) -> DataFrame:
    """Well-formed lines as the 61 text fields plus ``source_file``; splitting happens in the JVM."""
    parts = F.split(F.regexp_replace(F.col("line"), r"\r$", ""), "\t", -1)
    # Empty fields become NULL, as the CSV reader does for extracted files.  They do so within the
    # array: code for each of the 61 columns would make a method that the JVM never compiles.
    fields = F.transform(parts, lambda field: F.nullif(field, F.lit("")))
    split = lines.select(fields.alias("_fields"), source_file.alias(SOURCE_FILE))
    return split.select(*(F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(EVENT_FIELDS)), SOURCE_FILE)


def member_events(lines: DataFrame) -> DataFrame:
    """The events of well-formed member lines; ``source_file`` is the member's name, like the extracted file's."""
    return line_events(lines.where(F.col("field_count") == FIELD_COUNT),
                       F.regexp_replace(base_name(F.col("path")), r"\.zip$", ""))


def archive_events(archives: DataFrame) -> DataFrame:
    """The events of all usable archives."""
    return member_events(member_lines(archives))
