"""DuckDB SQL stating what the feed scope jobs return, over the snapshot tables.

Scope is an exact, untrimmed, case-sensitive match of ``ActionGeo_CountryCode``
against the lookup's ``fips_code``; NULL never matches.
"""

from __future__ import annotations

_IN_SCOPE = "ActionGeo_CountryCode IN (SELECT fips_code FROM country_lookup WHERE fips_code IS NOT NULL)"

_SCOPED = """
scoped AS (
  SELECT e.*, l.country_name
  FROM event_export e JOIN country_lookup l ON e.ActionGeo_CountryCode = l.fips_code
)"""

_FILE_TIME = "try_strptime(regexp_extract(source_file, '([0-9]{14})\\.export\\.CSV$', 1), '%Y%m%d%H%M%S')"

SCOPE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_read,
  CAST(count_if(coalesce({_IN_SCOPE}, false)) AS BIGINT) AS rows_in_scope
FROM event_export"""

COUNTRY_COVERAGE_SQL = f"""WITH {_SCOPED}
SELECT country_name, ActionGeo_CountryCode AS action_geo_country_code,
  CAST(count(*) AS BIGINT) AS event_signal_count,
  min(SQLDATE) AS earliest_sqldate, max(SQLDATE) AS latest_sqldate
FROM scoped GROUP BY country_name, ActionGeo_CountryCode"""

TOP_OUT_OF_SCOPE_CODES_SQL = f"""
SELECT ActionGeo_CountryCode AS action_geo_country_code, CAST(count(*) AS BIGINT) AS row_count
FROM event_export
WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode <> ''
  AND NOT coalesce({_IN_SCOPE}, false)
GROUP BY ActionGeo_CountryCode
ORDER BY row_count DESC, action_geo_country_code ASC
LIMIT 15"""

LATEST_FILES_SCOPE_COVERAGE_SQL = f"""WITH
files AS (
  SELECT source_file FROM (SELECT DISTINCT source_file FROM event_export)
  ORDER BY {_FILE_TIME} DESC NULLS LAST, source_file DESC LIMIT 96
),
chosen AS (SELECT e.* FROM event_export e JOIN files USING (source_file)),
total AS (SELECT CAST(count(*) AS BIGINT) AS rows_read_in_files FROM chosen)
SELECT l.country_name, c.ActionGeo_CountryCode AS action_geo_country_code,
  total.rows_read_in_files, CAST(count(*) AS BIGINT) AS event_signal_count,
  min(c.SQLDATE) AS earliest_sqldate, max(c.SQLDATE) AS latest_sqldate
FROM chosen c JOIN country_lookup l ON c.ActionGeo_CountryCode = l.fips_code, total
GROUP BY l.country_name, c.ActionGeo_CountryCode, total.rows_read_in_files"""

PREVIEW_SCOPED_EVENTS_SQL = f"""WITH {_SCOPED}
SELECT GLOBALEVENTID, SQLDATE, country_name, ActionGeo_FullName, ActionGeo_CountryCode,
  Actor1Name, Actor2Name, EventCode, EventBaseCode, EventRootCode, QuadClass,
  NumMentions, NumSources, NumArticles, AvgTone, SOURCEURL
FROM scoped
ORDER BY TRY_CAST(GLOBALEVENTID AS DECIMAL(38,0)) ASC NULLS LAST, source_file ASC NULLS LAST
LIMIT 20"""

PREVIEW_FEED_ROWS_SQL = """
SELECT GLOBALEVENTID, SQLDATE, Actor1Name, Actor2Name, EventCode, EventRootCode, QuadClass,
  NumMentions, AvgTone, ActionGeo_FullName, ActionGeo_CountryCode, SOURCEURL, source_file
FROM event_export
ORDER BY TRY_CAST(GLOBALEVENTID AS DECIMAL(38,0)) ASC NULLS LAST, source_file ASC NULLS LAST
LIMIT 10"""

LATEST_FILE_SMOKE_SQL = f"""WITH
newest AS (
  SELECT source_file FROM (SELECT DISTINCT source_file FROM event_export)
  ORDER BY {_FILE_TIME} DESC NULLS LAST, source_file DESC LIMIT 1
)
SELECT e.source_file, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(coalesce({_IN_SCOPE}, false)) AS BIGINT) AS rows_in_scope,
  CAST(61 AS INTEGER) AS field_count
FROM event_export e JOIN newest USING (source_file)
GROUP BY e.source_file"""


def _plain_int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({col}) AS INTEGER) END"


COUNTRY_SUMMARY_SQL = f"""WITH {_SCOPED}
SELECT country_name, ActionGeo_CountryCode AS action_geo_country_code,
  CAST(count(*) AS BIGINT) AS spark_event_signal_count,
  CAST(sum({_plain_int('NumMentions')}) AS BIGINT) AS spark_total_mentions,
  CAST(sum({_plain_int('NumSources')}) AS BIGINT) AS spark_total_sources,
  CAST(sum({_plain_int('NumArticles')}) AS BIGINT) AS spark_total_articles,
  avg(TRY_CAST(AvgTone AS DOUBLE)) AS spark_avg_tone
FROM scoped GROUP BY country_name, ActionGeo_CountryCode"""
