"""Landed event files as the input of a warehouse, all of them or those that no earlier load has taken.

A landing folder holds extracted export files in ``<root>/csv``, archives in
``<root>/zip`` and the scope lookup in ``<root>/country_lookup.csv``.  An export
that landed both ways is read from its extracted file.  A feed snapshot's tables
serve the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name
from eventsignals.schema import FIELD_COUNT
from eventsignals.sources.archives import line_events, member_lines, unextracted_paths
from eventsignals.sources.tables import FeedSnapshot, Warehouse
from eventsignals.sources.text_files import read_lookup

TSV = "tsv"
ARCHIVE = "archive"


class NoEventFileError(RuntimeError):
    """Raised when the landing folder holds no event file."""


def _file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, empty files included (Spark's own sources skip those).

    The names arrive as one text, so the number of calls doesn't grow with the files.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(system.listStatus(path))
    names = [text.rsplit("/", 1)[-1] for text in jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")]
    return [name for name in names if name and name[0] not in "._"]


def landed_files(spark: SparkSession, root: str) -> dict[str, str]:
    """The event files of a landing folder by name, and how each would be read."""
    root = root.rstrip("/")
    zipped = (name.removesuffix(".zip") for name in _file_names(spark, f"{root}/zip") if name.endswith(".zip"))
    return dict.fromkeys(zipped, ARCHIVE) | dict.fromkeys(_file_names(spark, f"{root}/csv"), TSV)


class LandedFiles:
    """Event files with their lines, events and an account of them."""

    def __init__(self, spark: SparkSession, files: Mapping[str, str]):
        self.spark = spark
        self.names = list(files)
        self.files = spark.createDataFrame(sorted(files.items()), "source_file string, loaded_from string")

    @property
    def counts(self) -> DataFrame:
        """``source_file, lines_read, malformed_lines`` of every file that has lines."""
        raise NotImplementedError

    def account(self, raw: DataFrame) -> DataFrame:
        """Per event file: lines read, malformed lines, and its rows in the raw table."""
        loaded = raw.groupBy(F.col("filename").alias("source_file")).agg(F.count(F.lit(1)).alias("rows_loaded"))
        joined = self.files.join(self.counts, "source_file", "left").join(loaded, "source_file", "left")
        return joined.select("source_file", "loaded_from", *(
            F.coalesce(name, F.lit(0)).alias(name) for name in ("lines_read", "malformed_lines", "rows_loaded")))


def _line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("field_count") != FIELD_COUNT).alias("malformed_lines"))


class LandingFolder(LandedFiles):
    """The event files of one landing folder, except those named in ``loaded``.

    Lines are read and unzipped once, into the warehouse's raw layer.  Files
    that are left out are not opened.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse, loaded: Iterable[str] = (), batch_id: int = 0):
        self.root = root.rstrip("/")
        loaded = set(loaded)
        files = {name: source for name, source in landed_files(spark, root).items() if name not in loaded}
        super().__init__(spark, files)
        exports = [name for name, source in files.items() if source == TSV]
        archives = [f"{name}.zip" for name, source in files.items() if source == ARCHIVE]
        parts = ([self._extracted_lines(exports)] if exports else []) + ([self._archived_lines(archives)] if archives else [])
        if not parts:
            parts = [spark.createDataFrame([], "source_file string, line string")]
        lines = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
        lines = lines.withColumn("line", F.regexp_replace("line", r"\r$", "")).where(F.col("line") != "")
        fields = F.length("line") - F.length(F.replace(F.col("line"), F.lit("\t"), F.lit(""))) + 1
        self.lines = warehouse.write_batch(lines.withColumn("field_count", fields), "raw", "landed_lines", batch_id)

    # Spark lists a folder and applies conditions on file names before it opens a file.
    def _extracted_lines(self, names: list[str]) -> DataFrame:
        lines = self.spark.read.option("lineSep", "\n").text(f"{self.root}/csv").where(F.col("_metadata.file_name").isin(names))
        return lines.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))

    def _archived_lines(self, names: list[str]) -> DataFrame:
        archives = self.spark.read.format("binaryFile").load(f"{self.root}/zip").where(F.col("_metadata.file_name").isin(names))
        return member_lines(archives).select(F.regexp_replace(base_name(F.col("path")), r"\.zip$", "").alias("source_file"), "line")

    @property
    def event_export(self) -> DataFrame:
        """Well-formed lines as the 61 text fields plus ``source_file``."""
        return line_events(self.lines.where(F.col("field_count") == FIELD_COUNT), F.col("source_file"))

    @property
    def malformed_lines(self) -> DataFrame:
        """Lines without exactly 61 fields."""
        return self.lines.where(F.col("field_count") != FIELD_COUNT)

    @property
    def counts(self) -> DataFrame:
        return _line_counts(self.lines)

    @property
    def country_lookup(self) -> DataFrame:
        return read_lookup(self.spark, f"{self.root}/country_lookup.csv")


class SnapshotFiles(LandedFiles):
    """The event files behind a snapshot's tables, except those named in ``loaded``.

    Conditions on names reach the scan, which skips the parts of the table that hold other files.
    """

    def __init__(self, snapshot: FeedSnapshot, warehouse: Warehouse, loaded: Iterable[str] = (), batch_id: int = 0):
        loaded = set(loaded)
        self.country_lookup = snapshot.country_lookup
        exports = {row.source_file for row in snapshot.event_export.select("source_file").distinct().collect()}
        paths = {path.rsplit("/", 1)[-1].removesuffix(".zip"): path
                 for path in unextracted_paths(snapshot.archives, snapshot.landing_files)}
        paths = {name: path for name, path in paths.items() if name not in loaded | exports}
        super().__init__(snapshot.spark, dict.fromkeys(exports - loaded, TSV) | dict.fromkeys(paths, ARCHIVE))
        archives = snapshot.archives.where(F.col("path").isin(list(paths.values())))
        name = F.regexp_replace(base_name(F.col("path")), r"\.zip$", "")
        lines = member_lines(archives).where(~F.col("line").rlike(r"^\s*$")).select(name.alias("source_file"), "line", "field_count")
        self.lines = warehouse.write_batch(lines, "raw", "landed_lines", batch_id)
        self.extracted = snapshot.event_export.where(F.col("source_file").isin(list(exports - loaded)))

    @property
    def event_export(self) -> DataFrame:
        archived = line_events(self.lines.where(F.col("field_count") == FIELD_COUNT), F.col("source_file"))
        return self.extracted.unionByName(archived)

    @property
    def malformed_lines(self) -> DataFrame:
        return self.lines.where(F.col("field_count") != FIELD_COUNT)

    @property
    def counts(self) -> DataFrame:
        rows = self.extracted.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("lines_read"), F.lit(0).cast("long").alias("malformed_lines"))
        return rows.union(_line_counts(self.lines))
