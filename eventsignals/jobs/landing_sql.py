"""DuckDB SQL stating what the listing and landing jobs return.

The inventory keeps listing lines whose last white-space token ends with
``.export.CSV.zip`` and whose 14-digit file time is real and not earlier than
the window start (2026-06-01 00:00 UTC minus 90 days).  The manifest matches
the expected landing paths under the default root exactly.
"""

from __future__ import annotations

#: Window start of the default run: 2026-06-01 00:00 UTC minus 90 days.
WINDOW_START = "2026-03-03 00:00:00"
#: Run clock of the default run.
RUN_AS_OF = "2026-06-01 00:00:00"
#: Default landing root.
LANDING_ROOT = "file:/srv/eventfeed/landing"

_ENTRIES = """
tokenized AS (
  SELECT regexp_extract_all(line, '\\S+') AS tok FROM feed_listing
),
entries AS (
  SELECT tok[len(tok)] AS file_url, len(tok) AS n_tok,
    CASE WHEN len(tok) >= 2 THEN tok[1] END AS size1,
    CASE WHEN len(tok) >= 3 THEN tok[2] END AS size2
  FROM tokenized WHERE len(tok) >= 1
),
timed AS (
  SELECT *, regexp_extract(file_url, '[^/]*$') AS filename,
    try_strptime(regexp_extract(regexp_extract(file_url, '[^/]*$'),
                                '([0-9]{14})\\.export\\.CSV\\.zip$', 1), '%Y%m%d%H%M%S') AS ts
  FROM entries WHERE ends_with(file_url, '.export.CSV.zip')
),
parsed AS (
  SELECT ts AS file_datetime_utc, strftime(ts, '%Y-%m-%d') AS file_date,
    CAST(hour(ts) AS BIGINT) AS file_hour, CAST(minute(ts) AS BIGINT) AS file_minute,
    filename, file_url, n_tok,
    CASE WHEN regexp_full_match(size1, '[0-9]+') THEN TRY_CAST(size1 AS BIGINT) END AS size_field_1_bytes,
    CASE WHEN regexp_full_match(size2, '[0-9]+') THEN TRY_CAST(size2 AS BIGINT) END AS size_field_2_bytes
  FROM timed WHERE ts IS NOT NULL
)"""

_INVENTORY = _ENTRIES + f""",
inventory AS (
  SELECT file_datetime_utc, file_date, file_hour, file_minute, filename, file_url,
    size_field_1_bytes, size_field_2_bytes,
    round_even(size_field_1_bytes / 1024.0 / 1024.0, 2) AS size_field_1_mb,
    round_even(size_field_2_bytes / 1024.0 / 1024.0, 2) AS size_field_2_mb
  FROM parsed WHERE file_datetime_utc >= TIMESTAMP '{WINDOW_START}'
)"""

_MANIFEST = _INVENTORY + f""",
paths AS (
  SELECT *, '{LANDING_ROOT}/zip/' || filename AS zip_local_path,
    replace(filename, '.zip', '') AS csv_filename,
    '{LANDING_ROOT}/csv/' || replace(filename, '.zip', '') AS csv_local_path
  FROM inventory
),
flagged AS (
  SELECT p.*,
    p.zip_local_path IN (SELECT path FROM landing_files) AS zip_exists,
    p.csv_local_path IN (SELECT path FROM landing_files) AS csv_exists
  FROM paths p
),
manifest AS (
  SELECT *, NOT zip_exists AS needs_download, zip_exists AND NOT csv_exists AS needs_extract,
    CASE WHEN zip_exists AND csv_exists THEN 'ready'
         WHEN zip_exists THEN 'zip_downloaded_not_extracted' ELSE 'missing' END AS local_status,
    TIMESTAMP '{RUN_AS_OF}' AS manifest_generated_at_utc
  FROM flagged
)"""

FILE_INVENTORY_SQL = f"WITH {_INVENTORY}\nSELECT * FROM inventory"

INVENTORY_SUMMARY_SQL = f"""WITH {_INVENTORY}
SELECT CAST(count(*) AS BIGINT) AS file_count,
  min(file_datetime_utc) AS earliest_file_datetime_utc,
  max(file_datetime_utc) AS latest_file_datetime_utc,
  sum(size_field_1_mb) AS total_size_field_1_mb, sum(size_field_2_mb) AS total_size_field_2_mb
FROM inventory"""

FILES_PER_DAY_SQL = f"""WITH {_INVENTORY}
SELECT file_date, CAST(count(*) AS BIGINT) AS file_count FROM inventory GROUP BY file_date"""

INVENTORY_EDGE_DATES_SQL = f"""WITH {_INVENTORY},
daily AS (SELECT file_date, CAST(count(*) AS BIGINT) AS file_count FROM inventory GROUP BY file_date)
SELECT * FROM (SELECT 'first' AS edge, file_date, file_count FROM daily ORDER BY file_date LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'last' AS edge, file_date, file_count FROM daily ORDER BY file_date DESC LIMIT 5)"""

LANDED_PATHS_SQL = f"""
SELECT DISTINCT path FROM landing_files WHERE starts_with(path, '{LANDING_ROOT}/')"""

LANDING_MANIFEST_SQL = f"""WITH {_MANIFEST}
SELECT file_datetime_utc, file_date, file_hour, file_minute, filename, file_url,
  size_field_1_bytes, size_field_2_bytes, size_field_1_mb, size_field_2_mb,
  zip_local_path, csv_filename, csv_local_path, zip_exists, csv_exists, needs_download,
  needs_extract, local_status, manifest_generated_at_utc
FROM manifest"""

MANIFEST_STATUS_COUNTS_SQL = f"""WITH {_MANIFEST}
SELECT local_status, CAST(count(*) AS BIGINT) AS file_count FROM manifest GROUP BY local_status"""

BACKLOG_TOTALS_SQL = f"""WITH {_MANIFEST}
SELECT CAST(count(*) AS BIGINT) AS files_expected,
  CAST(count_if(NOT zip_exists) AS BIGINT) AS files_to_download,
  CAST(count_if(zip_exists AND NOT csv_exists) AS BIGINT) AS files_to_extract,
  CAST(count_if(zip_exists AND csv_exists) AS BIGINT) AS files_ready
FROM manifest"""

PLAN_FETCH_SQL = f"""WITH {_MANIFEST}
SELECT file_datetime_utc, filename, file_url, zip_local_path FROM manifest
WHERE NOT zip_exists
ORDER BY file_datetime_utc DESC, filename, file_url
LIMIT 14"""

LATEST_MANIFEST_FILES_SQL = f"""WITH {_MANIFEST}
SELECT file_datetime_utc, filename, zip_exists, csv_exists, local_status FROM manifest
ORDER BY file_datetime_utc DESC, filename, file_url
LIMIT 5"""

READY_EVENT_FILES_SQL = f"""WITH {_MANIFEST}
SELECT DISTINCT csv_local_path FROM manifest WHERE local_status = 'ready'"""

LATEST_FILES_SQL = f"""WITH {_ENTRIES}
SELECT filename, max(file_datetime_utc) AS file_datetime_utc, min(file_url) AS file_url
FROM parsed WHERE n_tok >= 3
GROUP BY filename
ORDER BY file_datetime_utc DESC, filename
LIMIT 1"""

FEED_GAPS_SQL = f"""WITH {_INVENTORY},
slots AS (
  SELECT unnest(generate_series(TIMESTAMP '{WINDOW_START}', TIMESTAMP '{RUN_AS_OF}' - INTERVAL 15 MINUTE,
                                INTERVAL 15 MINUTE)) AS t
),
named AS (
  SELECT t, '{LANDING_ROOT}/csv/' || strftime(t, '%Y%m%d%H%M%S') || '.export.CSV' AS csv,
    '{LANDING_ROOT}/zip/' || strftime(t, '%Y%m%d%H%M%S') || '.export.CSV.zip' AS zip
  FROM slots
),
states AS (
  SELECT t, CASE WHEN csv IN (SELECT path FROM landing_files WHERE length > 0) THEN 'covered'
                 WHEN csv IN (SELECT path FROM landing_files) THEN 'empty'
                 WHEN zip IN (SELECT path FROM landing_files) THEN 'not_extracted'
                 WHEN t IN (SELECT file_datetime_utc FROM inventory) THEN 'not_downloaded'
                 ELSE 'not_listed' END AS gap_state
  FROM named
),
runs AS (
  SELECT *, row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY gap_state ORDER BY t) AS run FROM states
)
SELECT min(t) AS gap_start, max(t) AS gap_end, gap_state, CAST(count(*) AS BIGINT) AS slot_count
FROM runs WHERE gap_state <> 'covered' GROUP BY gap_state, run"""
