"""Text inputs: the feed listing, extracted export files and the lookup CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name
from eventsignals.schema import EVENT_FIELDS, EVENT_SCHEMA, LOOKUP_SCHEMA, SOURCE_FILE


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """The feed's published listing as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


#: Options of the headerless, tab-separated export reader: no quoting, and
#: lines without exactly 61 fields dropped whatever columns a plan selects.
EVENT_READER_OPTIONS: dict[str, str] = {
    "sep": "\t",
    "header": "false",
    "mode": "DROPMALFORMED",
    "quote": "\u0000",
    "escape": "\u0000",
    "columnPruning": "false",
}


def with_source_file(frame: DataFrame) -> DataFrame:
    """The 61 fields plus ``source_file``, the base name of the file each row came from."""
    name = F.url_decode(base_name(F.col("_metadata.file_path")))
    return frame.select(*EVENT_FIELDS, name.alias(SOURCE_FILE))


def read_event_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless tab-separated export files as 61 text fields plus ``source_file``.

    Lines without exactly 61 fields are dropped.  Column pruning is switched
    off for this reader so the field count is checked whichever columns a
    later plan selects; otherwise a pruned scan would keep short lines.
    ``source_file`` is the file's base name, decoded from the reader's URI.
    """
    reader = spark.read.schema(EVENT_SCHEMA).options(**EVENT_READER_OPTIONS)
    frame = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return with_source_file(frame)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The scope lookup CSV (header ``country_name, fips_code, notes``)."""
    frame = spark.read.schema(LOOKUP_SCHEMA).option("header", True).csv(path)
    return frame.select("country_name", "fips_code", "notes")
