"""SQL that states what a job returns, for testing the Spark jobs against DuckDB.

Each statement reads the snapshot tables as views named after them and lives
as a named constant beside the job it states (``*_sql`` modules of
:mod:`eventsignals.jobs`).  Jobs whose result is open (the quality report,
fetch accounting, whole-run builds) have no statement.
"""

from __future__ import annotations

from eventsignals.jobs import check_sql, feed_sql, landing_sql, warehouse_sql


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {
        "scope_counts": feed_sql.SCOPE_COUNTS_SQL,
        "country_coverage": feed_sql.COUNTRY_COVERAGE_SQL,
        "top_out_of_scope_codes": feed_sql.TOP_OUT_OF_SCOPE_CODES_SQL,
        "latest_files_scope_coverage": feed_sql.LATEST_FILES_SCOPE_COVERAGE_SQL,
        "preview_scoped_events": feed_sql.PREVIEW_SCOPED_EVENTS_SQL,
        "latest_file_smoke": feed_sql.LATEST_FILE_SMOKE_SQL,
        "preview_feed_rows": feed_sql.PREVIEW_FEED_ROWS_SQL,
        "country_summary": feed_sql.COUNTRY_SUMMARY_SQL,
        "file_inventory": landing_sql.FILE_INVENTORY_SQL,
        "inventory_summary": landing_sql.INVENTORY_SUMMARY_SQL,
        "files_per_day": landing_sql.FILES_PER_DAY_SQL,
        "inventory_edge_dates": landing_sql.INVENTORY_EDGE_DATES_SQL,
        "landed_paths": landing_sql.LANDED_PATHS_SQL,
        "landing_manifest": landing_sql.LANDING_MANIFEST_SQL,
        "manifest_status_counts": landing_sql.MANIFEST_STATUS_COUNTS_SQL,
        "backlog_totals": landing_sql.BACKLOG_TOTALS_SQL,
        "plan_fetch": landing_sql.PLAN_FETCH_SQL,
        "ready_event_files": landing_sql.READY_EVENT_FILES_SQL,
        "latest_manifest_files": landing_sql.LATEST_MANIFEST_FILES_SQL,
        "latest_files": landing_sql.LATEST_FILES_SQL,
        "feed_gaps": landing_sql.FEED_GAPS_SQL,
        "stage_events": warehouse_sql.STAGE_EVENTS_SQL,
        "current_events": warehouse_sql.CURRENT_EVENTS_SQL,
        "safety_incidents": warehouse_sql.SAFETY_INCIDENTS_SQL,
        "expected_weekly_counts": warehouse_sql.EXPECTED_WEEKLY_COUNTS_SQL,
        "spike_drivers": warehouse_sql.SPIKE_DRIVERS_SQL,
        "spike_revisions": warehouse_sql.SPIKE_REVISIONS_SQL,
        "staging_cast_failures": warehouse_sql.STAGING_CAST_FAILURES_SQL,
        "stage_countries": warehouse_sql.STAGE_COUNTRIES_SQL,
        "dim_country": warehouse_sql.DIM_COUNTRY_SQL,
        "dim_date": warehouse_sql.DIM_DATE_SQL,
        "dim_event_code": warehouse_sql.DIM_EVENT_CODE_SQL,
        "dim_actor": warehouse_sql.DIM_ACTOR_SQL,
        "fact_event_signal": warehouse_sql.FACT_EVENT_SIGNAL_SQL,
        "regional_spike_monitor": warehouse_sql.REGIONAL_SPIKE_MONITOR_SQL,
        "country_event_profile": warehouse_sql.COUNTRY_EVENT_PROFILE_SQL,
        "country_actor_profile": warehouse_sql.COUNTRY_ACTOR_PROFILE_SQL,
        "weekly_trend_series": warehouse_sql.WEEKLY_TREND_SERIES_SQL,
        "country_options": warehouse_sql.COUNTRY_OPTIONS_SQL,
        "fact_kpis": warehouse_sql.FACT_KPIS_SQL,
        "summary_metrics": warehouse_sql.SUMMARY_METRICS_SQL,
        "spike_report": warehouse_sql.SPIKE_REPORT_SQL,
        "top_events_report": warehouse_sql.TOP_EVENTS_REPORT_SQL,
        "top_actors_report": warehouse_sql.TOP_ACTORS_REPORT_SQL,
        "event_leaderboard": warehouse_sql.EVENT_LEADERBOARD_SQL,
        "actor_leaderboard": warehouse_sql.ACTOR_LEADERBOARD_SQL,
        "check_staged_not_null": check_sql.CHECK_STAGED_NOT_NULL_SQL,
        "check_fact_keys_unique": check_sql.CHECK_FACT_KEYS_UNIQUE_SQL,
        "check_fact_references": check_sql.CHECK_FACT_REFERENCES_SQL,
        "check_marts_not_empty": check_sql.CHECK_MARTS_NOT_EMPTY_SQL,
        "check_date_derivations": check_sql.CHECK_DATE_DERIVATIONS_SQL,
        "check_layer_row_counts": check_sql.CHECK_LAYER_ROW_COUNTS_SQL,
        "check_event_count_is_one": check_sql.CHECK_EVENT_COUNT_IS_ONE_SQL,
        "check_no_future_dates": check_sql.CHECK_NO_FUTURE_DATES_SQL,
        "check_non_negative_metrics": check_sql.CHECK_NON_NEGATIVE_METRICS_SQL,
        "check_country_scope": check_sql.CHECK_COUNTRY_SCOPE_SQL,
    }
