"""Jobs that build and read the warehouse: staging, star schema, marts and reports.

Reports take ``stored_in``, a warehouse folder to read from: marts it holds are
not built again, and the feed is then not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsignals.jobs._common import DEFAULT_RUN, build, publish_csv, snapshot, warehouse
from eventsignals.plans import actor_identity, explain_spikes, incidents, late_reports, reports, staging, updates
from eventsignals.plans.versions import current_events as _current_events
from eventsignals.plans.warehouse import WarehouseBuild
from eventsignals.sources.archives import malformed
from eventsignals.sources.landing_folder import LandingFolder, NoEventFileError, SnapshotFiles
from eventsignals.sources.tables import EarlierSnapshot, Warehouse
from eventsignals.sources.text_files import read_lookup


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned and classified in-scope event rows (a lazy projection)."""
    s = snapshot(spark, folder)
    return staging.stage_events(staging.load_raw(s.event_export, s.country_lookup, DEFAULT_RUN.as_of))


def current_events(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every event, with the number of versions seen."""
    return _current_events(stage_events(spark, folder))


def safety_incidents(spark: SparkSession, folder: str, max_gap_days: int = 1) -> DataFrame:
    """Candidate incidents from public-safety signals: where, from when to when, how widely reported."""
    events = warehouse(spark).write(incidents.safety_events(current_events(spark, folder)), "marts", "safety_events")
    return incidents.safety_incidents(events, max_gap_days)


def expected_weekly_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN.as_of) -> DataFrame:
    """How many events each recent country week will hold once late reports are in."""
    return late_reports.expected_weekly_counts(stage_events(spark, folder), as_of)


def staging_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Values present in raw text that could not be typed, per staged column.

    Reported into the quality layer before any dimension or fact is built.
    """
    b = build(spark, folder)
    report = staging.staging_cast_failures(b.raw)
    return b.warehouse.write(report, "quality", "staging_cast_failures")


def stage_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Scope countries keyed in name order with the region label."""
    return staging.stage_countries(snapshot(spark, folder).country_lookup, DEFAULT_RUN.region)


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every scope country, stored in the marts layer."""
    return build(spark, folder, "dim_country").dim_country


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Observed event days with calendar parts, stored in the marts layer."""
    return build(spark, folder, "dim_date").dim_date


def dim_event_code(spark: SparkSession, folder: str) -> DataFrame:
    """Observed event codes with class and frequency, stored in the marts layer."""
    return build(spark, folder, "dim_event_code").dim_event_code


def dim_actor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct actors of both roles with hashed keys, stored in the marts layer."""
    return build(spark, folder, "dim_actor").dim_actor


def resolve_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Every actor record with its identity: one for all spellings, codes and partial records of an actor."""
    b = build(spark, folder)
    actors = b.warehouse.write(actor_identity.observed_actors(b.staged), "marts", "observed_actors")
    return b.warehouse.write(actor_identity.resolve_actors(actors), "marts", "actor_identities")


def fact_event_signal(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed fact row per staged event, stored in the marts layer."""
    return build(spark, folder, "fact_event_signal").fact


def regional_spike_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly volume per country, change from the previous observed week and a spike flag."""
    return build(spark, folder, "mart_regional_spike_monitoring").spikes


def country_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's event-code mix with share and rank, stored in the marts layer."""
    return build(spark, folder, "mart_country_event_profile").event_profile


def country_actor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's actors by role with one shared rank, stored in the marts layer."""
    return build(spark, folder, "mart_country_actor_profile").actor_profile


def weekly_trend_series(spark: SparkSession, folder: str, country: str | None = None,
                        stored_in: str | None = None) -> DataFrame:
    spikes = build(spark, folder, "mart_regional_spike_monitoring", stored_in=stored_in).spikes
    return reports.weekly_trend_series(spikes, country)


def weekly_country_matrix(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    """Weeks by scope-country columns of event counts (gaps as 0)."""
    b = build(spark, folder, "mart_regional_spike_monitoring", stored_in=stored_in)
    # The lookup holds one row per scope country; its names become the columns.
    names = [r.country_name for r in b.lookup.select("country_name").distinct().collect()]
    return reports.weekly_matrix(b.spikes, sorted(names))


def country_options(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    return reports.country_options(build(spark, folder, "mart_regional_spike_monitoring", stored_in=stored_in).spikes)


def fact_kpis(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    return reports.fact_kpis(build(spark, folder, stored_in=stored_in).fact)


def summary_metrics(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    """Name-value summary of the warehouse, exported as CSV."""
    b = build(spark, folder, stored_in=stored_in)
    return publish_csv(warehouse(spark), reports.summary_metrics(b.fact, b.dim_actor), "summary_metrics")


def spike_report(spark: SparkSession, folder: str, country: str | None = None,
                 stored_in: str | None = None) -> DataFrame:
    b = build(spark, folder, "mart_regional_spike_monitoring", stored_in=stored_in)
    return publish_csv(warehouse(spark), reports.spike_report(b.spikes, country), "spike_report",
                       [F.desc_nulls_last("week_start_date"), F.desc_nulls_last("event_signal_count"),
                        F.asc_nulls_last("country_name")])


def _profile_source(spark: SparkSession, folder: str, mart: str, stored_in: str | None) -> WarehouseBuild:
    """A build that keeps the whole mart only if there is a warehouse to keep it in."""
    return build(spark, folder, *([mart] if stored_in else []), stored_in=stored_in)


def top_events_report(spark: SparkSession, folder: str, n: int = 10,
                      country: str | None = None, stored_in: str | None = None) -> DataFrame:
    b = _profile_source(spark, folder, "mart_country_event_profile", stored_in)
    return publish_csv(warehouse(spark), reports.top_events_report(b.top_events(n), n, country),
                       "top_events_report", [F.asc_nulls_last("country_name"), "country_event_rank"])


def top_actors_report(spark: SparkSession, folder: str, n: int = 10,
                      country: str | None = None, stored_in: str | None = None) -> DataFrame:
    b = _profile_source(spark, folder, "mart_country_actor_profile", stored_in)
    return publish_csv(warehouse(spark), reports.top_actors_report(b.top_actors(n), n, country),
                       "top_actors_report", [F.asc_nulls_last("country_name"), "country_actor_rank"])


def event_leaderboard(spark: SparkSession, folder: str, country: str | None = None,
                      stored_in: str | None = None, per_country: int = 10) -> DataFrame:
    b = _profile_source(spark, folder, "mart_country_event_profile", stored_in)
    return reports.event_leaderboard(b.top_events(per_country), country, per_country)


def actor_leaderboard(spark: SparkSession, folder: str, country: str | None = None,
                      stored_in: str | None = None, per_country: int = 10) -> DataFrame:
    b = _profile_source(spark, folder, "mart_country_actor_profile", stored_in)
    return reports.actor_leaderboard(b.top_actors(per_country), country, per_country)


def spike_drivers(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    """The event codes, provinces and actors behind every possible spike, by how much they changed."""
    b = build(spark, folder, "mart_regional_spike_monitoring", "dim_actor", stored_in=stored_in)
    return explain_spikes.spike_drivers(b.fact, b.spikes, b.dim_actor)


def spike_revisions(spark: SparkSession, folder: str, stored_before: str = "20260501",
                    stored_in: str | None = None) -> DataFrame:
    """Country weeks whose count or flag has changed since an earlier run stored the spike mart.

    ``stored_in`` names that run's warehouse.  Without it, the run of the time is
    repeated: it stores the mart over the export files named below ``stored_before``.
    """
    mart = "mart_regional_spike_monitoring"
    if stored_in is None:
        earlier = EarlierSnapshot(spark, folder, stored_before)
        stored = WarehouseBuild(earlier, warehouse(spark), DEFAULT_RUN, store={mart}).spikes
    else:
        stored = Warehouse(spark, stored_in).read("marts", mart)
    return explain_spikes.spike_revisions(stored, build(spark, folder).spikes)


def build_warehouse(spark: SparkSession, folder: str, stored_in: str | None = None) -> DataFrame:
    """Landed files (extracted exports and usable archives) to checked marts in one run.

    Builds raw, staging, star schema and the three marts, stores the window's
    manifest, the quarantined archive lines and the cast failures beside them, and returns the
    stored sixty-check quality report.

    ``stored_in`` names a warehouse folder to keep.  Each run then loads only the
    files that none before it has loaded; the tables end as a full build would leave them.
    """
    if stored_in is not None:
        target, feed = Warehouse(spark, stored_in), snapshot(spark, folder)
        updates.load_new_files(target, feed.country_lookup, DEFAULT_RUN,
                               lambda loaded, batch_id: SnapshotFiles(feed, target, loaded, batch_id))
        target.write(WarehouseBuild(feed, target, DEFAULT_RUN).manifest, "metadata", "landing_manifest")
        return target.read("quality", "check_results")
    b = build(spark, folder, store_all=True, include_archives=True)
    b.keep(lambda: b.manifest, "metadata", "landing_manifest")
    b.keep(lambda: malformed(b.archive_lines), "raw", "quarantined_lines")
    b.keep(lambda: staging.staging_cast_failures(b.raw), "quality", "staging_cast_failures")
    # The quality report needs every table, so it builds and stores all layers.
    return b.quality


def build_from_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landed files to checked marts, with an account of every file's lines.

    Writes the raw table, the star schema, the marts, the malformed lines and
    the quality report.  Fails when no event file has landed.
    """
    target = warehouse(spark)
    landed = LandingFolder(spark, root, target)
    if not landed.names:
        raise NoEventFileError(f"no event file has landed in {root}")
    target.write(landed.malformed_lines, "raw", "quarantined_lines")
    b = WarehouseBuild(landed, target, DEFAULT_RUN)
    b.check()
    return target.write(landed.account(b.raw), "metadata", "landed_files")


def update_warehouse(spark: SparkSession, root: str, stored_in: str) -> DataFrame:
    """Load the files that landed in a folder since the last run into the warehouse kept in ``stored_in``.

    The first run builds it.  Returns the rows and events of every table before
    and after; a run without new files changes nothing.
    """
    target = Warehouse(spark, stored_in)
    before = updates.table_sizes(target)
    updates.load_new_files(target, read_lookup(spark, f"{root.rstrip('/')}/country_lookup.csv"), DEFAULT_RUN,
                           lambda loaded, batch_id: LandingFolder(spark, root, target, loaded, batch_id))
    after = updates.table_sizes(target)
    rows = [(name, before[name][0], after[name][0], before[name][1], after[name][1]) for name in updates.TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, events_before long, events_after long")
