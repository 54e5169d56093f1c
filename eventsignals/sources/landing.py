"""The landing zone's file list.

In production the list comes from the file system itself through the
``binaryFile`` source with only ``path``, ``modificationTime`` and ``length``
selected, so file contents are never read.  Note that the ``binaryFile``
source skips zero-length files; a file list taken from a catalogue or an
inventory (like a snapshot's ``landing_files`` table) keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.functions.files import base_name, glob_to_regex


def scan_landing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files under ``root`` recursively whose name matches ``glob``.

    Only paths, times and lengths are selected, so file contents are never
    read.  Like every Spark file source it skips folders whose names start
    with ``_`` or ``.`` (temporary download folders).
    """
    frame = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob)
             .load(root))
    return frame.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
    )


def landed_paths(files: DataFrame, root: str, glob: str = "*") -> DataFrame:
    """Distinct paths under ``root`` whose last segment matches ``glob``.

    Presence is a path check: a zero-length file counts as landed.
    """
    prefix = root.rstrip("/") + "/"
    under_root = F.col("path").startswith(prefix)
    matches = base_name(F.col("path")).rlike(glob_to_regex(glob))
    return files.filter(under_root & matches).select("path").distinct()
