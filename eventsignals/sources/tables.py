"""Named tables: the landed feed as Parquet, and the warehouse layers.

A *feed snapshot* is a folder holding one Parquet table per input, named
``<table>.parquet``: ``event_export`` (extracted export rows), ``archives``
(landed archives with their bytes), ``landing_files`` (the landing zone's
file list), ``feed_listing`` (the published listing) and ``country_lookup``.

A *warehouse* is a folder with one sub-folder per layer (``raw``, ``marts``,
``reports``, ``quality`` ...).  Every table is written once per run and read
back, which cuts lineage: later stages scan Parquet with column pruning and
predicate pushdown instead of recomputing upstream plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_TABLES: tuple[str, ...] = (
    "event_export", "archives", "landing_files", "feed_listing", "country_lookup",
)


#: Partition column of tables that are stored one load at a time.
BATCH_COLUMN = "batch_id"


class FeedSnapshot:
    """Read access to the tables of one feed snapshot folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def event_export(self) -> DataFrame:
        return self.table("event_export")

    @property
    def archives(self) -> DataFrame:
        return self.table("archives")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def feed_listing(self) -> DataFrame:
        return self.table("feed_listing")

    @property
    def country_lookup(self) -> DataFrame:
        return self.table("country_lookup")


class EarlierSnapshot(FeedSnapshot):
    """A snapshot as it was before the export file named ``before`` landed."""

    def __init__(self, spark: SparkSession, folder: str, before: str):
        super().__init__(spark, folder)
        self.before = before

    @property
    def event_export(self) -> DataFrame:
        return super().event_export.where(F.col("source_file") < F.lit(self.before))


class Warehouse:
    """Layered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace ``layer.name`` with ``df`` and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        # The schema is known, so no job has to read it from the files.
        stored = self.spark.read.schema(df.schema).parquet(self.path(layer, name))
        if partition_by:
            stored = stored.select(*df.columns)
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def find(self, layer: str, name: str, keep_batch: bool = False) -> DataFrame | None:
        """The stored table, or ``None`` if the warehouse does not hold it."""
        try:
            found = self.read(layer, name)
            return found if keep_batch else found.drop(BATCH_COLUMN)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> DataFrame:
        """Replace one load's part of ``layer.name`` and return that part."""
        return self.write(df, layer, f"{name}/{BATCH_COLUMN}={batch_id}")

    def export_csv(self, df: DataFrame, name: str, layer: str = "exports", one_file: bool = True) -> str:
        """Write a report as CSV with a header.

        Aggregated reports go into one file.  Tables that grow with the feed
        are written by many tasks (``one_file=False``), each file with its header.
        """
        target = self.path(layer, name)
        ((df.coalesce(1) if one_file else df).write.mode("overwrite")
         .option("header", True).csv(target))
        return target

