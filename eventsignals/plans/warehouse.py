"""One batch build: feed snapshot to raw table, staging, star schema, marts and checks.

:class:`WarehouseBuild` materialises each layer on first use and reads it back
from Parquet, so every later stage starts from stored columns (pruned, with
filters pushed to the scan) instead of re-running upstream plans.  The
lookup, region label, run date and window are parameters (:class:`RunConfig`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsignals.plans import marts, quality, staging, star
from eventsignals.plans.inventory import file_inventory
from eventsignals.plans.manifest import landing_manifest
from eventsignals.sources.archives import member_events, member_lines, unextracted_paths
from eventsignals.sources.landing_folder import LandingFolder
from eventsignals.sources.tables import FeedSnapshot, Warehouse


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one reporting run.

    ``as_of`` is the run's clock: the window's end, the load time and the
    no-future-dates check all use it.
    """
    as_of: str
    days: int = 90
    landing_root: str = "file:/srv/eventfeed/landing"
    region: str = staging.DEFAULT_REGION
    fetch_limit: int = 14
    fetch_order: str = "latest"

    @property
    def as_of_date(self) -> dt.date:
        return dt.date.fromisoformat(self.as_of[:10])


#: Partition column of the stored raw table: the export file's day, ``yyyy-MM-dd``.
RAW_PARTITION = "file_date"

ALL_TABLES: frozenset[str] = frozenset({
    "raw_events", "dim_country", "dim_date", "dim_event_code", "dim_actor",
    "fact_event_signal", "mart_regional_spike_monitoring", "mart_country_event_profile",
    "mart_country_actor_profile",
})


class WarehouseBuild:
    """Lazily built layers of one warehouse run.

    ``store`` names the tables to write and read back (all by default).  A
    job that needs one table stores just that one and keeps its upstream
    layers as lazy plans, so Catalyst prunes and fuses them into a single
    scan; a full build stores every layer once so the many checks that read
    them start from Parquet.

    With ``reuse``, tables that the warehouse already holds are read and never
    replaced; only missing ones are built.
    """

    def __init__(self, snapshot: FeedSnapshot | LandingFolder, warehouse: Warehouse, run: RunConfig,
                 include_archives: bool = False, store: frozenset[str] | set[str] = ALL_TABLES,
                 reuse: bool = False):
        self.snapshot = snapshot
        self.warehouse = warehouse
        self.run = run
        self.include_archives = include_archives
        self.store = frozenset(store)
        self.reuse = reuse
        #: What the rows broke, if this build wrote the fact.
        self.row_checks: quality.RowChecks | None = None

    def keep(self, plan: Callable[[], DataFrame], layer: str, name: str) -> DataFrame:
        """The stored table ``layer.name``, written from ``plan`` unless it is there to reuse."""
        found = self.warehouse.find(layer, name) if self.reuse else None
        return self.warehouse.write(plan(), layer, name) if found is None else found

    def _layer(self, plan: Callable[[], DataFrame], layer: str, name: str) -> DataFrame:
        if name in self.store:
            return self.keep(plan, layer, name)
        found = self.warehouse.find(layer, name) if self.reuse else None
        return plan() if found is None else found

    @property
    def lookup(self) -> DataFrame:
        return self.snapshot.country_lookup

    @property
    def feed(self) -> DataFrame:
        """Extracted export rows; if asked, also rows of usable archives that were never extracted."""
        feed = self.snapshot.event_export
        if self.include_archives:
            paths = unextracted_paths(self.snapshot.archives, self.snapshot.landing_files)
            feed = feed.unionByName(member_events(self.archive_lines.where(F.col("path").isin(paths))))
        return feed

    @cached_property
    def archive_lines(self) -> DataFrame:
        """Every line of the landed archives, unzipped once and stored."""
        return self.warehouse.write(member_lines(self.snapshot.archives), "raw", "archive_lines")

    def raw_plan(self) -> DataFrame:
        return staging.load_raw(self.feed, self.lookup, self.run.as_of)

    @cached_property
    def raw(self) -> DataFrame:
        """The raw table; stored partitioned by the day of the export file it came from.

        Rows of one export file are contiguous in the landing zone, so each
        task writes one or two day folders, and reads of recent files or of
        one day prune every other folder.
        """
        found = self.warehouse.find("raw", "raw_events") if self.reuse else None
        if found is not None:
            return found.drop(RAW_PARTITION)
        plan = self.raw_plan()
        if "raw_events" not in self.store:
            return plan
        day = F.regexp_extract(F.col("filename"), r"^([0-9]{4})([0-9]{2})([0-9]{2})", 0)
        file_date = F.when(day != "", F.concat_ws("-", F.substring(day, 1, 4),
                                                  F.substring(day, 5, 2), F.substring(day, 7, 2)))
        stored = self.warehouse.write(plan.withColumn(RAW_PARTITION, file_date), "raw",
                                      "raw_events", partition_by=[RAW_PARTITION])
        return stored.drop(RAW_PARTITION)

    @property
    def staged(self) -> DataFrame:
        """Staging is a projection of the raw table (never stored itself)."""
        return staging.stage_events(self.raw)

    @property
    def countries(self) -> DataFrame:
        return staging.stage_countries(self.lookup, self.run.region)

    @cached_property
    def dim_country(self) -> DataFrame:
        return self._layer(lambda: star.dim_country(self.countries), "marts", "dim_country")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._layer(lambda: star.dim_date(self.staged), "marts", "dim_date")

    @cached_property
    def dim_event_code(self) -> DataFrame:
        return self._layer(lambda: star.dim_event_code(self.staged), "marts", "dim_event_code")

    @cached_property
    def dim_actor(self) -> DataFrame:
        return self._layer(lambda: star.dim_actor(self.staged), "marts", "dim_actor")

    @cached_property
    def fact(self) -> DataFrame:
        def checked() -> DataFrame:
            self.row_checks = quality.RowChecks(self.run.as_of_date)
            return self.row_checks.fact(star.fact_events(self.row_checks.staged(self.staged), self.dim_country))

        if "fact_event_signal" in self.store:
            return self.keep(checked, "marts", "fact_event_signal")
        return self._layer(lambda: star.fact_events(self.staged, self.dim_country), "marts", "fact_event_signal")

    @cached_property
    def spikes(self) -> DataFrame:
        return self._layer(lambda: marts.spike_monitor(self.fact, self.dim_country),
                           "marts", "mart_regional_spike_monitoring")

    @cached_property
    def event_profile(self) -> DataFrame:
        return self._layer(
            lambda: marts.event_profile(self.fact, self.dim_country, self.dim_event_code),
            "marts", "mart_country_event_profile")

    @cached_property
    def actor_profile(self) -> DataFrame:
        return self._layer(
            lambda: marts.actor_profile(self.fact, self.dim_country, self.dim_actor),
            "marts", "mart_country_actor_profile")

    def top_events(self, n: int) -> DataFrame:
        """Each country's first ``n`` event codes: from the mart if it is stored, else without ranking the others."""
        if self.reuse or "mart_country_event_profile" in self.store:
            return self.event_profile
        return marts.event_profile(self.fact, self.dim_country, self.dim_event_code, top=n)

    def top_actors(self, n: int) -> DataFrame:
        """Each country's first ``n`` actors by role, likewise."""
        if self.reuse or "mart_country_actor_profile" in self.store:
            return self.actor_profile
        return marts.actor_profile(self.fact, self.dim_country, self.dim_actor, top=n)

    def materialize(self, parallelism: int = 4) -> None:
        """Build every layer, running independent writes as concurrent Spark jobs.

        Dimensions and the fact only depend on raw (and the country
        dimension), and the three marts only on the fact and dimensions, so
        each wave is submitted together: small aggregations of one table no
        longer leave the cluster idle while another waits its turn.
        """
        waves = (
            ("raw", "dim_country"),
            ("dim_date", "dim_event_code", "dim_actor", "fact"),
            ("spikes", "event_profile", "actor_profile"),
        )
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for wave in waves:
                for future in [pool.submit(getattr, self, name) for name in wave]:
                    future.result()

    def tables(self) -> dict[str, DataFrame]:
        """Every checked table by name (building what is missing)."""
        return {
            "stg_events": self.staged,
            "stg_countries": self.countries,
            "dim_date": self.dim_date,
            "dim_country": self.dim_country,
            "dim_event_code": self.dim_event_code,
            "dim_actor": self.dim_actor,
            "fact_event_signal": self.fact,
            "mart_regional_spike_monitoring": self.spikes,
            "mart_country_event_profile": self.event_profile,
            "mart_country_actor_profile": self.actor_profile,
        }

    def register_views(self) -> None:
        """Name every table for SQL users of the session."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    @cached_property
    def quality(self) -> DataFrame:
        def report() -> DataFrame:
            if self.store == ALL_TABLES:
                self.materialize()
            tables = self.tables()
            counts = self.row_checks and self.row_checks.result()
            return quality.quality_report(tables, self.raw, self.run.as_of_date, counts)

        found = self.warehouse.find("quality", "check_results") if self.reuse else None
        if found is None or found.where("check_type != 'rule'").isEmpty():  # at most single checks have run
            return self.warehouse.write(report(), "quality", "check_results")
        return found

    def check(self) -> DataFrame:
        """Build and store every table, run the quality checks and return their report."""
        return self.quality

    def record_check(self, check_name: str, violations: DataFrame) -> DataFrame:
        """Store a check's violations, put its verdict into the report, and return the stored violations.

        The report holds one row for each check, so an earlier verdict of this check goes.
        """
        found = self.warehouse.write(violations, "quality", f"violations_{check_name}")
        name = f"check_{check_name}"
        report = self.warehouse.find("quality", "check_results")
        rows = [] if report is None else [
            tuple(row) for row in report.where(F.col("check_name") != name).drop("verdict").collect()]
        rows.append((name, "rule", quality.RULE_TABLES.get(name), None, found.count()))
        self.warehouse.write(quality.finish_report(found.sparkSession, rows).coalesce(1), "quality", "check_results")
        return found

    # Landing-side tables of the same run.
    @property
    def inventory(self) -> DataFrame:
        return file_inventory(self.snapshot.feed_listing, self.run.as_of, self.run.days)

    @property
    def manifest(self) -> DataFrame:
        return landing_manifest(self.inventory, self.snapshot.landing_files,
                                self.run.landing_root, self.run.as_of)
