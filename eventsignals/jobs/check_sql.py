"""DuckDB SQL stating what the data-check jobs return (their violations).

Every statement builds the checked tables from the snapshot with the
warehouse SQL and selects the rows that break the rule; a passing check
returns no rows.
"""

from __future__ import annotations

from eventsignals.jobs.warehouse_sql import (
    ACTOR_PROFILE_CTE, COUNTRY_CTES, DIM_ACTOR_CTE, DIM_EVENT_CODE_CTES, EVENT_PROFILE_CTE,
    FACT_CTE, SPIKE_CTE, STAGED_CTES,
)

#: Run date of the default run.
RUN_DATE = "2026-06-01"

_STAGED = "WITH " + ",".join((STAGED_CTES, COUNTRY_CTES)) + "\n"
_FACT = "WITH " + ",".join((STAGED_CTES, COUNTRY_CTES, FACT_CTE)) + "\n"

_NOT_NULL_COLUMNS = ("global_event_id", "event_date", "sea_country_name",
                     "action_geo_country_code", "event_code", "event_root_code")

CHECK_STAGED_NOT_NULL_SQL = _STAGED + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM staged"
    for c in _NOT_NULL_COLUMNS) + "\n) WHERE null_rows > 0"

CHECK_FACT_KEYS_UNIQUE_SQL = _FACT + """
SELECT 'event_signal_key' AS key_column, event_signal_key AS key_value,
  CAST(count(*) AS BIGINT) AS occurrences
FROM fact WHERE event_signal_key IS NOT NULL GROUP BY event_signal_key HAVING count(*) > 1
UNION ALL
SELECT 'global_event_id', global_event_id, CAST(count(*) AS BIGINT)
FROM fact WHERE global_event_id IS NOT NULL GROUP BY global_event_id HAVING count(*) > 1"""

CHECK_FACT_REFERENCES_SQL = "WITH " + ",".join(
    (STAGED_CTES, COUNTRY_CTES, FACT_CTE, DIM_EVENT_CODE_CTES)) + """,
dim_date AS (SELECT DISTINCT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key
             FROM staged WHERE event_date IS NOT NULL)
SELECT 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS missing_key,
  CAST(count(*) AS BIGINT) AS fact_rows
FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
GROUP BY date_key
UNION ALL
SELECT 'country_key', CAST(country_key AS VARCHAR), CAST(count(*) AS BIGINT)
FROM fact WHERE country_key IS NOT NULL
  AND country_key NOT IN (SELECT country_key FROM dim_country)
GROUP BY country_key
UNION ALL
SELECT 'event_code_key', event_code_key, CAST(count(*) AS BIGINT)
FROM fact WHERE event_code_key IS NOT NULL
  AND event_code_key NOT IN (SELECT event_code_key FROM dim_event_code)
GROUP BY event_code_key"""

CHECK_MARTS_NOT_EMPTY_SQL = "WITH " + ",".join(
    (STAGED_CTES, COUNTRY_CTES, FACT_CTE, DIM_EVENT_CODE_CTES, DIM_ACTOR_CTE, SPIKE_CTE,
     EVENT_PROFILE_CTE, ACTOR_PROFILE_CTE)) + """
SELECT * FROM (
  SELECT 'mart_regional_spike_monitoring' AS mart_name, CAST(count(*) AS BIGINT) AS row_count
  FROM spike_mart
  UNION ALL SELECT 'mart_country_event_profile', CAST(count(*) AS BIGINT) FROM event_profile
  UNION ALL SELECT 'mart_country_actor_profile', CAST(count(*) AS BIGINT) FROM actor_profile
) WHERE row_count = 0"""

CHECK_DATE_DERIVATIONS_SQL = _STAGED + """
SELECT global_event_id, event_date, event_week_start, event_month_start, source_file
FROM staged
WHERE event_week_start <> CAST(date_trunc('week', event_date) AS DATE)
   OR event_month_start <> CAST(date_trunc('month', event_date) AS DATE)"""

CHECK_LAYER_ROW_COUNTS_SQL = _FACT + """,
counts AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM raw
  UNION ALL SELECT CAST(count(*) AS BIGINT) FROM staged
  UNION ALL SELECT CAST(count(*) AS BIGINT) FROM fact
)
SELECT min(n) AS min_row_count, max(n) AS max_row_count FROM counts HAVING min(n) <> max(n)"""

CHECK_EVENT_COUNT_IS_ONE_SQL = _FACT + """
SELECT event_signal_key, event_count FROM fact WHERE event_count <> 1"""

CHECK_NO_FUTURE_DATES_SQL = _STAGED + f"""
SELECT global_event_id, event_date, date_added, source_file FROM staged
WHERE event_date > DATE '{RUN_DATE}'"""

CHECK_NON_NEGATIVE_METRICS_SQL = _FACT + """
SELECT event_signal_key, event_count, num_mentions, num_sources, num_articles FROM fact
WHERE event_count < 0 OR num_mentions < 0 OR num_sources < 0 OR num_articles < 0"""

CHECK_COUNTRY_SCOPE_SQL = _STAGED + """
SELECT s.global_event_id, s.sea_country_name, s.action_geo_country_code FROM staged s
WHERE NOT EXISTS (
  SELECT 1 FROM stg_countries c
  WHERE c.sea_country_name = s.sea_country_name
    AND c.action_geo_country_code = s.action_geo_country_code)"""
