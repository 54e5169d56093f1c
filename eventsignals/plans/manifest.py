"""Reconciling the windowed inventory with the landing zone.

Each expected archive gets its landing state: ``ready`` when both the ZIP and
its extracted TSV landed, ``zip_downloaded_not_extracted`` when only the ZIP
did, and ``missing`` otherwise (a TSV without its ZIP is missing too).

The landing zone's distinct paths are looked up twice, for archives and for
extracted files; both joins use the same shuffle of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.functions.files import landing_paths
from eventsignals.plans._time import instant_lit
from eventsignals.plans.inventory import INVENTORY_COLUMNS

READY = "ready"
ZIP_ONLY = "zip_downloaded_not_extracted"
MISSING = "missing"

MANIFEST_COLUMNS: tuple[str, ...] = INVENTORY_COLUMNS + (
    "zip_local_path", "csv_filename", "csv_local_path", "zip_exists", "csv_exists",
    "needs_download", "needs_extract", "local_status", "manifest_generated_at_utc",
)


class EmptyInventoryError(RuntimeError):
    """Raised when the window holds no export file to reconcile."""


def landing_manifest(inventory: DataFrame, files: DataFrame, root: str,
                     as_of: dt.datetime | str) -> DataFrame:
    """The inventory with landing paths, presence flags and landing status."""
    paths = landing_paths(root, F.col("filename"))
    expected = inventory.select(*INVENTORY_COLUMNS, *[c.alias(k) for k, c in paths.items()])
    landed = files.select("path").distinct()
    zips = landed.select(F.col("path").alias("_zip_path"))
    csvs = landed.select(F.col("path").alias("_csv_path"))
    joined = (expected
              .join(zips, expected["zip_local_path"] == zips["_zip_path"], "left")
              .join(csvs, expected["csv_local_path"] == csvs["_csv_path"], "left"))
    zip_exists = F.col("_zip_path").isNotNull()
    csv_exists = F.col("_csv_path").isNotNull()
    status = (F.when(zip_exists & csv_exists, READY)
              .when(zip_exists, ZIP_ONLY)
              .otherwise(MISSING))
    return joined.select(
        *INVENTORY_COLUMNS, "zip_local_path", "csv_filename", "csv_local_path",
        zip_exists.alias("zip_exists"),
        csv_exists.alias("csv_exists"),
        (~zip_exists).alias("needs_download"),
        (zip_exists & ~csv_exists).alias("needs_extract"),
        status.alias("local_status"),
        instant_lit(as_of).alias("manifest_generated_at_utc"),
    )


def require_rows(df: DataFrame, error: type[Exception], message: str) -> DataFrame:
    """Fail fast when ``df`` is empty (a cheap ``isEmpty`` probe)."""
    if df.isEmpty():
        raise error(message)
    return df


def status_counts(manifest: DataFrame) -> DataFrame:
    """``file_count`` per ``local_status``."""
    return manifest.groupBy("local_status").agg(F.count(F.lit(1)).alias("file_count"))


def backlog_totals(manifest: DataFrame) -> DataFrame:
    """Files expected, to download, to extract and ready, in one row."""
    return manifest.agg(
        F.count(F.lit(1)).alias("files_expected"),
        F.count_if(F.col("needs_download")).alias("files_to_download"),
        F.count_if(F.col("needs_extract")).alias("files_to_extract"),
        F.count_if(F.col("local_status") == READY).alias("files_ready"),
    )


def plan_fetch(manifest: DataFrame, limit: int = 14, order: str = "latest") -> DataFrame:
    """The next ``limit`` window files without a landed ZIP, newest or oldest first."""
    if order not in ("latest", "oldest"):
        raise ValueError("order must be 'latest' or 'oldest'")
    when = F.col("file_datetime_utc")
    first = when.desc() if order == "latest" else when.asc()
    return (manifest.where(F.col("needs_download"))
            .orderBy(first, F.col("filename").asc(), F.col("file_url").asc())
            .limit(limit)
            .select("file_datetime_utc", "filename", "file_url", "zip_local_path"))


def latest_manifest_files(manifest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest manifest rows with their landing state, newest first.

    A top-n pick (each task keeps its best ``n``), ties by file name then URL.
    """
    return (manifest.orderBy(F.col("file_datetime_utc").desc(), F.col("filename").asc(),
                             F.col("file_url").asc())
            .limit(n)
            .select("file_datetime_utc", "filename", "zip_exists", "csv_exists", "local_status"))


def ready_files(manifest: DataFrame) -> DataFrame:
    """Distinct extracted-file paths whose ZIP and TSV both landed."""
    return manifest.where(F.col("local_status") == READY).select("csv_local_path").distinct()


def fetch_run(manifest: DataFrame, limit: int = 14, order: str = "latest") -> DataFrame:
    """The files one run works on: up to ``limit`` window files without an extracted TSV."""
    when = F.col("file_datetime_utc")
    first = when.desc() if order == "latest" else when.asc()
    return (manifest.where(~F.col("csv_exists"))
            .orderBy(first, F.col("filename").asc(), F.col("file_url").asc())
            .limit(limit)
            .select("zip_local_path", "zip_exists"))


def ingest_outcome(selected: DataFrame, audit: DataFrame) -> DataFrame:
    """Account for one fetch run over the files it selected (see :func:`fetch_run`).

    A selected file counts as downloaded when its ZIP landed, and as extracted
    when its archive is extracted or usable (status ``already_extracted`` or
    ``ok``); ``audit`` need only hold the selected archives.  Failures of each
    stage are the differences.  Returns one row with the five figures.
    """
    usable = audit.where(F.col("archive_status").isin("already_extracted", "ok")).select(
        F.col("path").alias("_usable_path")).distinct()
    joined = selected.join(usable, selected["zip_local_path"] == usable["_usable_path"], "left")
    downloaded = F.col("zip_exists")
    extracted = downloaded & F.col("_usable_path").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("files_selected"),
        F.count_if(downloaded).alias("files_downloaded"),
        F.count_if(extracted).alias("files_extracted"),
        (F.count(F.lit(1)) - F.count_if(downloaded)).alias("failed_downloads"),
        (F.count_if(downloaded) - F.count_if(extracted)).alias("failed_extractions"),
    )
