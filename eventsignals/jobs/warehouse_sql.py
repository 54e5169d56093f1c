"""DuckDB SQL stating what the warehouse jobs return, over the snapshot tables.

Each constant is one self-contained query that reads the snapshot tables as
views named after them (``event_export``, ``country_lookup``).  The tests run
these statements in DuckDB and compare the result with the Spark job.  Shared
layers are written once as CTE text and spliced into each statement.
"""

from __future__ import annotations

#: The run clock of the default reporting run (load time and run date).
RUN_AS_OF = "2026-06-01 00:00:00"

# Characters trimmed from text fields: U+0020, U+00A0, U+1680, U+2000-U+200A,
# U+202F, U+205F and U+3000 (tabs are kept).
_TRIM_CODEPOINTS = [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
_TRIM_SET = " || ".join(f"chr({c})" for c in _TRIM_CODEPOINTS)


def _clean(col: str) -> str:
    return f"nullif(trim({col}, ws.c), '')"


def _int(col: str, sql_type: str = "INTEGER") -> str:
    return f"TRY_CAST(TRY_CAST({_clean(col)} AS DECIMAL(38,0)) AS {sql_type})"


def _double(col: str) -> str:
    return f"TRY_CAST({_clean(col)} AS DOUBLE)"


def _actor(n: int) -> str:
    fields = (("Code", "code"), ("Name", "name"), ("CountryCode", "country_code"),
              ("Type1Code", "type1_code"), ("Type2Code", "type2_code"), ("Type3Code", "type3_code"))
    return ",\n    ".join(f"{_clean(f'Actor{n}{raw}')} AS actor{n}_{name}" for raw, name in fields)


def _actor_key(prefix: str) -> str:
    six = [f"{prefix}_{f}" for f in ("code", "name", "country_code", "type1_code",
                                     "type2_code", "type3_code")]
    present = f"coalesce({', '.join(six[:4])}) IS NOT NULL"
    joined = " || '|' || ".join(f"coalesce({c}, '')" for c in six)
    return f"CASE WHEN {present} THEN md5({joined}) END"


#: In-scope raw rows and their staged (typed, cleaned, classified) form.
STAGED_CTES = f"""
ws AS (SELECT {_TRIM_SET} AS c),
raw AS (
  SELECT e.*, e.source_file AS filename, l.country_name AS sea_country_name,
         TIMESTAMP '{RUN_AS_OF}' AS loaded_at_utc
  FROM event_export e JOIN country_lookup l ON e.ActionGeo_CountryCode = l.fips_code
),
typed AS (
  SELECT
    {_int('GLOBALEVENTID', 'BIGINT')} AS global_event_id,
    CAST(try_strptime({_clean('SQLDATE')}, '%Y%m%d') AS DATE) AS event_date,
    {_int('MonthYear')} AS event_month_year,
    {_int('Year')} AS event_year,
    {_double('FractionDate')} AS fraction_date,
    {_actor(1)},
    {_actor(2)},
    {_int('IsRootEvent')} AS is_root_event,
    {_clean('EventCode')} AS event_code,
    {_clean('EventBaseCode')} AS event_base_code,
    {_clean('EventRootCode')} AS event_root_code,
    {_int('QuadClass')} AS quad_class,
    {_double('GoldsteinScale')} AS goldstein_scale,
    {_int('NumMentions')} AS num_mentions,
    {_int('NumSources')} AS num_sources,
    {_int('NumArticles')} AS num_articles,
    {_double('AvgTone')} AS avg_tone,
    {_clean('ActionGeo_Type')} AS action_geo_type,
    {_clean('ActionGeo_FullName')} AS action_geo_full_name,
    {_clean('ActionGeo_CountryCode')} AS action_geo_country_code,
    {_clean('ActionGeo_ADM1Code')} AS action_geo_adm1_code,
    {_clean('ActionGeo_ADM2Code')} AS action_geo_adm2_code,
    {_double('ActionGeo_Lat')} AS action_geo_lat,
    {_double('ActionGeo_Long')} AS action_geo_long,
    {_clean('ActionGeo_FeatureID')} AS action_geo_feature_id,
    {_clean('sea_country_name')} AS sea_country_name,
    try_strptime(DATEADDED, '%Y%m%d%H%M%S') AS date_added,
    {_clean('SOURCEURL')} AS source_url,
    filename AS source_file,
    loaded_at_utc
  FROM raw, ws
),
staged AS (
  SELECT global_event_id, event_date,
    CAST(date_trunc('week', event_date) AS DATE) AS event_week_start,
    CAST(date_trunc('month', event_date) AS DATE) AS event_month_start,
    event_month_year, event_year, fraction_date,
    actor1_code, actor1_name, actor1_country_code, actor1_type1_code, actor1_type2_code,
    actor1_type3_code, actor2_code, actor2_name, actor2_country_code, actor2_type1_code,
    actor2_type2_code, actor2_type3_code, is_root_event,
    event_code, event_base_code, event_root_code, quad_class,
    CASE quad_class WHEN 1 THEN 'Verbal Cooperation' WHEN 2 THEN 'Material Cooperation'
                    WHEN 3 THEN 'Verbal Conflict' WHEN 4 THEN 'Material Conflict'
                    ELSE 'Unknown' END AS quad_class_label,
    coalesce(quad_class IN (3, 4), false) AS is_conflict_quad,
    coalesce(event_root_code IN ('14', '17', '18', '19', '20'), false) AS is_public_safety_signal,
    goldstein_scale, num_mentions, num_sources, num_articles, avg_tone,
    action_geo_type, action_geo_full_name, action_geo_country_code, action_geo_adm1_code,
    action_geo_adm2_code, action_geo_lat, action_geo_long, action_geo_feature_id,
    sea_country_name, date_added, source_url, source_file, loaded_at_utc
  FROM typed
)"""

#: Scope countries keyed in name order, and the country dimension.
COUNTRY_CTES = f"""
ws_c AS (SELECT {_TRIM_SET} AS c),
stg_countries AS (
  SELECT CAST(row_number() OVER (ORDER BY country_name) AS BIGINT) AS sea_country_key,
         country_name AS sea_country_name, fips_code AS action_geo_country_code,
         'Southeast Asia' AS region_name, nullif(trim(notes, ws_c.c), '') AS notes
  FROM country_lookup, ws_c
),
dim_country AS (
  SELECT sea_country_key AS country_key, sea_country_name AS country_name,
         action_geo_country_code, region_name, notes
  FROM stg_countries
)"""

#: The event fact (one row per staged row).
FACT_CTE = f"""
fact AS (
  SELECT s.global_event_id AS event_signal_key, s.global_event_id,
    CAST(strftime(s.event_date, '%Y%m%d') AS INTEGER) AS date_key,
    d.country_key, s.event_code AS event_code_key,
    {_actor_key('actor1')} AS actor1_key,
    {_actor_key('actor2')} AS actor2_key,
    s.event_date, s.event_week_start, s.event_month_start,
    s.action_geo_full_name, s.action_geo_country_code, s.action_geo_adm1_code,
    s.action_geo_adm2_code, s.action_geo_lat, s.action_geo_long,
    CAST(1 AS INTEGER) AS event_count,
    s.num_mentions, s.num_sources, s.num_articles, s.avg_tone, s.goldstein_scale,
    s.quad_class, s.quad_class_label, s.is_conflict_quad, s.is_public_safety_signal,
    s.source_url, s.source_file, s.loaded_at_utc
  FROM staged s LEFT JOIN dim_country d
    ON s.sea_country_name = d.country_name AND s.action_geo_country_code = d.action_geo_country_code
)"""

_CODE_ATTRIBUTES = ("event_base_code", "event_root_code", "quad_class", "quad_class_label",
                    "is_conflict_quad", "is_public_safety_signal")


def _pick(attr: str) -> str:
    # The non-NULL value of the code's lowest event id (NULL ids last), ties by value.
    return f"""
pick_{attr} AS (
  SELECT event_code, {attr} FROM (
    SELECT event_code, {attr}, row_number() OVER (
      PARTITION BY event_code
      ORDER BY ({attr} IS NULL), global_event_id ASC NULLS LAST, {attr} ASC NULLS LAST) AS rn
    FROM staged WHERE event_code IS NOT NULL) WHERE rn = 1
)"""


#: The event-code dimension with repeatable attribute picks.
DIM_EVENT_CODE_CTES = ",".join(_pick(a) for a in _CODE_ATTRIBUTES) + """,
code_counts AS (
  SELECT event_code, count(*) AS sample_event_count FROM staged
  WHERE event_code IS NOT NULL GROUP BY event_code
),
dim_event_code AS (
  SELECT c.event_code AS event_code_key, """ + ", ".join(
    f"pick_{a}.{a}" for a in _CODE_ATTRIBUTES) + """,
    CAST(c.sample_event_count AS BIGINT) AS sample_event_count
  FROM code_counts c """ + " ".join(
    f"JOIN pick_{a} USING (event_code)" for a in _CODE_ATTRIBUTES) + "\n)"

#: Distinct actors of both roles with their hashed key.
DIM_ACTOR_CTE = f"""
actor_rows AS (
  SELECT actor1_code AS actor_code, actor1_name AS actor_name,
         actor1_country_code AS actor_country_code, actor1_type1_code AS actor_type1_code,
         actor1_type2_code AS actor_type2_code, actor1_type3_code AS actor_type3_code
  FROM staged
  UNION ALL
  SELECT actor2_code, actor2_name, actor2_country_code, actor2_type1_code,
         actor2_type2_code, actor2_type3_code
  FROM staged
),
dim_actor AS (
  SELECT {_actor_key('actor')} AS actor_key, actor_code, actor_name, actor_country_code,
         actor_type1_code, actor_type2_code, actor_type3_code
  FROM (SELECT DISTINCT * FROM actor_rows
        WHERE coalesce(actor_code, actor_name, actor_country_code, actor_type1_code) IS NOT NULL)
)"""

_MEASURES = """
    CAST(sum(coalesce(num_mentions, 0)) AS BIGINT) AS total_mentions,
    CAST(sum(coalesce(num_sources, 0)) AS BIGINT) AS total_sources,
    CAST(sum(coalesce(num_articles, 0)) AS BIGINT) AS total_articles,
    avg(avg_tone) AS avg_tone,
    avg(goldstein_scale) AS avg_goldstein_scale"""

#: The weekly spike mart.
SPIKE_CTE = f"""
weekly AS (
  SELECT country_key, event_week_start AS week_start_date,
    CAST(count(*) AS BIGINT) AS event_signal_count,
    CAST(count_if(is_conflict_quad) AS BIGINT) AS conflict_signal_count,
    CAST(count_if(is_public_safety_signal) AS BIGINT) AS public_safety_signal_count,{_MEASURES}
  FROM fact GROUP BY country_key, event_week_start
),
changed AS (
  SELECT *, CAST(lag(event_signal_count) OVER (
      PARTITION BY country_key ORDER BY week_start_date ASC NULLS LAST) AS BIGINT) AS prev
  FROM weekly
),
spikes AS (
  SELECT w.country_key, d.country_name, d.action_geo_country_code, w.week_start_date,
    w.event_signal_count,
    w.prev AS previous_week_event_signal_count,
    CAST(w.event_signal_count - coalesce(w.prev, 0) AS BIGINT) AS week_on_week_change,
    CASE WHEN w.prev IS NULL OR w.prev = 0 THEN NULL
         ELSE round(CAST(w.event_signal_count AS DOUBLE) / CAST(w.prev AS DOUBLE) * 100) / 100
    END AS week_on_week_ratio,
    w.conflict_signal_count, w.public_safety_signal_count,
    w.total_mentions, w.total_sources, w.total_articles, w.avg_tone, w.avg_goldstein_scale
  FROM changed w LEFT JOIN dim_country d ON w.country_key = d.country_key
),
spike_mart AS (
  SELECT *, CASE
      WHEN previous_week_event_signal_count IS NULL THEN 'No prior week'
      WHEN (week_on_week_ratio >= 2.0 AND event_signal_count >= 10)
           OR week_on_week_change >= 10 THEN 'Possible spike'
      ELSE 'Normal / monitor' END AS spike_flag
  FROM spikes
)"""

#: The event-code profile mart.
EVENT_PROFILE_CTE = f"""
code_groups AS (
  SELECT country_key, event_code_key, CAST(count(*) AS BIGINT) AS event_signal_count,{_MEASURES}
  FROM fact GROUP BY country_key, event_code_key
),
code_ranked AS (
  SELECT *,
    round(CAST(event_signal_count AS DOUBLE)
          / CAST(sum(event_signal_count) OVER (PARTITION BY country_key) AS DOUBLE) * 10000)
      / 10000 AS share_of_country_events,
    CAST(row_number() OVER (PARTITION BY country_key
      ORDER BY event_signal_count DESC, event_code_key ASC NULLS LAST) AS BIGINT)
      AS country_event_rank
  FROM code_groups
),
event_profile AS (
  SELECT g.country_key, d.country_name, d.action_geo_country_code, g.event_code_key,
    c.event_base_code, c.event_root_code, c.quad_class, c.quad_class_label,
    c.is_conflict_quad, c.is_public_safety_signal, g.event_signal_count,
    g.total_mentions, g.total_sources, g.total_articles, g.avg_tone, g.avg_goldstein_scale,
    g.share_of_country_events, g.country_event_rank
  FROM code_ranked g
  LEFT JOIN dim_event_code c ON g.event_code_key = c.event_code_key
  LEFT JOIN dim_country d ON g.country_key = d.country_key
)"""

#: The actor profile mart.
ACTOR_PROFILE_CTE = f"""
roles AS (
  SELECT country_key, actor1_key AS actor_key, 'Actor 1' AS actor_position,
         is_conflict_quad, is_public_safety_signal, num_mentions, num_sources,
         num_articles, avg_tone, goldstein_scale
  FROM fact WHERE actor1_key IS NOT NULL
  UNION ALL
  SELECT country_key, actor2_key, 'Actor 2', is_conflict_quad, is_public_safety_signal,
         num_mentions, num_sources, num_articles, avg_tone, goldstein_scale
  FROM fact WHERE actor2_key IS NOT NULL
),
role_groups AS (
  SELECT country_key, actor_key, actor_position,
    CAST(count(*) AS BIGINT) AS actor_event_signal_count,
    CAST(count_if(is_conflict_quad) AS BIGINT) AS conflict_signal_count,
    CAST(count_if(is_public_safety_signal) AS BIGINT) AS public_safety_signal_count,{_MEASURES}
  FROM roles GROUP BY country_key, actor_key, actor_position
),
role_described AS (
  SELECT g.*, a.actor_code, a.actor_name, a.actor_country_code, a.actor_type1_code,
         a.actor_type2_code, a.actor_type3_code
  FROM role_groups g LEFT JOIN dim_actor a ON g.actor_key = a.actor_key
),
actor_profile AS (
  SELECT r.country_key, d.country_name, d.action_geo_country_code, r.actor_key,
    r.actor_code, r.actor_name, r.actor_country_code, r.actor_type1_code,
    r.actor_type2_code, r.actor_type3_code, r.actor_position, r.actor_event_signal_count,
    r.conflict_signal_count, r.public_safety_signal_count, r.total_mentions,
    r.total_sources, r.total_articles, r.avg_tone, r.avg_goldstein_scale,
    CAST(row_number() OVER (PARTITION BY r.country_key ORDER BY
      r.actor_event_signal_count DESC, r.actor_name ASC NULLS LAST, r.actor_code ASC NULLS LAST,
      r.actor_key ASC NULLS LAST, r.actor_position ASC,
      r.actor_country_code ASC NULLS LAST, r.actor_type1_code ASC NULLS LAST,
      r.actor_type2_code ASC NULLS LAST, r.actor_type3_code ASC NULLS LAST) AS BIGINT)
      AS country_actor_rank
  FROM role_described r LEFT JOIN dim_country d ON r.country_key = d.country_key
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = (STAGED_CTES, COUNTRY_CTES)
_WITH_FACT = _with(*_BASE, FACT_CTE)

LOAD_RAW_EVENTS_SQL = _with(STAGED_CTES) + """
SELECT * EXCLUDE (source_file) FROM raw"""

STAGE_EVENTS_SQL = _with(STAGED_CTES) + "SELECT * FROM staged"

STAGE_COUNTRIES_SQL = _with(COUNTRY_CTES) + "SELECT * FROM stg_countries"

DIM_COUNTRY_SQL = _with(COUNTRY_CTES) + "SELECT * FROM dim_country"

DIM_DATE_SQL = _with(STAGED_CTES) + """
SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, event_date,
  CAST(date_trunc('week', event_date) AS DATE) AS week_start_date,
  CAST(date_trunc('month', event_date) AS DATE) AS month_start_date,
  CAST(year(event_date) AS BIGINT) AS year, CAST(quarter(event_date) AS BIGINT) AS quarter,
  CAST(month(event_date) AS BIGINT) AS month, strftime(event_date, '%Y-%m') AS year_month,
  dayname(event_date) AS day_name
FROM (SELECT DISTINCT event_date FROM staged WHERE event_date IS NOT NULL)"""

DIM_EVENT_CODE_SQL = _with(STAGED_CTES, DIM_EVENT_CODE_CTES) + "SELECT * FROM dim_event_code"

DIM_ACTOR_SQL = _with(STAGED_CTES, DIM_ACTOR_CTE) + "SELECT * FROM dim_actor"

FACT_EVENT_SIGNAL_SQL = _WITH_FACT + "SELECT * FROM fact"

REGIONAL_SPIKE_MONITOR_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE) + "SELECT * FROM spike_mart"

COUNTRY_EVENT_PROFILE_SQL = (_with(*_BASE, FACT_CTE, DIM_EVENT_CODE_CTES, EVENT_PROFILE_CTE)
                             + "SELECT * FROM event_profile")

COUNTRY_ACTOR_PROFILE_SQL = (_with(*_BASE, FACT_CTE, DIM_ACTOR_CTE, ACTOR_PROFILE_CTE)
                             + "SELECT * FROM actor_profile")

WEEKLY_TREND_SERIES_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE) + """
SELECT week_start_date, country_name, event_signal_count, spike_flag FROM spike_mart
WHERE week_start_date IS NOT NULL AND country_name IS NOT NULL"""

COUNTRY_OPTIONS_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE) + """
SELECT DISTINCT country_name FROM spike_mart WHERE country_name IS NOT NULL"""

FACT_KPIS_SQL = _WITH_FACT + """
SELECT CAST(count(*) AS BIGINT) AS event_signal_rows,
  CAST(count(DISTINCT country_key) AS BIGINT) AS countries,
  CAST(count(DISTINCT event_code_key) AS BIGINT) AS event_codes
FROM fact"""

SUMMARY_METRICS_SQL = _with(*_BASE, FACT_CTE, DIM_ACTOR_CTE) + """
SELECT 'event_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM fact
UNION ALL SELECT 'countries_in_fact', CAST(count(DISTINCT country_key) AS BIGINT) FROM fact
UNION ALL SELECT 'event_codes_in_fact', CAST(count(DISTINCT event_code_key) AS BIGINT) FROM fact
UNION ALL SELECT 'actors_in_dim_actor', CAST(count(*) AS BIGINT) FROM dim_actor"""

SPIKE_REPORT_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE) + """
SELECT country_name, week_start_date, event_signal_count, previous_week_event_signal_count,
  week_on_week_change, week_on_week_ratio, conflict_signal_count, public_safety_signal_count,
  total_mentions, total_sources, total_articles, avg_tone, spike_flag
FROM spike_mart
ORDER BY week_start_date DESC NULLS LAST, event_signal_count DESC NULLS LAST,
  country_name ASC NULLS LAST"""

TOP_EVENTS_REPORT_SQL = (_with(*_BASE, FACT_CTE, DIM_EVENT_CODE_CTES, EVENT_PROFILE_CTE) + """
SELECT country_name, event_code_key, event_root_code, quad_class_label, is_conflict_quad,
  is_public_safety_signal, event_signal_count, share_of_country_events, country_event_rank,
  total_mentions, total_sources, total_articles, avg_tone
FROM event_profile WHERE country_event_rank <= 10
ORDER BY country_name ASC NULLS LAST, country_event_rank""")

_ACTOR_LABEL = "coalesce(actor_name, actor_code, actor_country_code, 'Unknown')"

TOP_ACTORS_REPORT_SQL = (_with(*_BASE, FACT_CTE, DIM_ACTOR_CTE, ACTOR_PROFILE_CTE) + f"""
SELECT country_name, actor_position, {_ACTOR_LABEL} AS actor_label, actor_code,
  actor_country_code, actor_type1_code, actor_event_signal_count, conflict_signal_count,
  public_safety_signal_count, country_actor_rank, total_mentions, total_sources,
  total_articles, avg_tone
FROM actor_profile WHERE country_actor_rank <= 10
ORDER BY country_name ASC NULLS LAST, country_actor_rank""")

EVENT_LEADERBOARD_SQL = (_with(*_BASE, FACT_CTE, DIM_EVENT_CODE_CTES, EVENT_PROFILE_CTE) + """
SELECT country_name || ' | ' || event_code_key AS label, country_name, event_code_key,
  event_signal_count, country_event_rank
FROM event_profile WHERE country_event_rank <= 10
ORDER BY event_signal_count DESC, country_name ASC NULLS LAST, country_event_rank ASC
LIMIT 20""")

ACTOR_LEADERBOARD_SQL = (_with(*_BASE, FACT_CTE, DIM_ACTOR_CTE, ACTOR_PROFILE_CTE) + f"""
SELECT country_name || ' | ' || {_ACTOR_LABEL} AS label, country_name, actor_position,
  {_ACTOR_LABEL} AS actor_label, actor_event_signal_count, country_actor_rank
FROM actor_profile WHERE country_actor_rank <= 10
ORDER BY actor_event_signal_count DESC, country_name ASC NULLS LAST, country_actor_rank ASC
LIMIT 20""")

# Typed staged columns and the SQL that types each from its raw field.
_TYPED_COLUMNS = (
    ("global_event_id", "GLOBALEVENTID", _int("GLOBALEVENTID", "BIGINT")),
    ("event_date", "SQLDATE", f"try_strptime({_clean('SQLDATE')}, '%Y%m%d')"),
    ("event_month_year", "MonthYear", _int("MonthYear")),
    ("event_year", "Year", _int("Year")),
    ("fraction_date", "FractionDate", _double("FractionDate")),
    ("is_root_event", "IsRootEvent", _int("IsRootEvent")),
    ("quad_class", "QuadClass", _int("QuadClass")),
    ("goldstein_scale", "GoldsteinScale", _double("GoldsteinScale")),
    ("num_mentions", "NumMentions", _int("NumMentions")),
    ("num_sources", "NumSources", _int("NumSources")),
    ("num_articles", "NumArticles", _int("NumArticles")),
    ("avg_tone", "AvgTone", _double("AvgTone")),
    ("action_geo_lat", "ActionGeo_Lat", _double("ActionGeo_Lat")),
    ("action_geo_long", "ActionGeo_Long", _double("ActionGeo_Long")),
    ("date_added", "DATEADDED", "try_strptime(DATEADDED, '%Y%m%d%H%M%S')"),
)

STAGING_CAST_FAILURES_SQL = _with(STAGED_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, "
    f"CAST(count_if({_clean(raw)} IS NOT NULL AND {typed} IS NULL) AS BIGINT) AS failed_count "
    f"FROM raw, ws" for col, raw, typed in _TYPED_COLUMNS)

CURRENT_EVENTS_SQL = _with(STAGED_CTES) + """
SELECT * EXCLUDE (place) FROM (
  SELECT *, count(*) OVER (PARTITION BY global_event_id) AS version_count,
    row_number() OVER (PARTITION BY global_event_id
      ORDER BY date_added DESC NULLS LAST, source_file DESC NULLS LAST, s ASC) AS place
  FROM staged s WHERE global_event_id IS NOT NULL)
WHERE place = 1"""

SAFETY_INCIDENTS_SQL = f"WITH current AS ({CURRENT_EVENTS_SQL})" + """, taken AS (
  SELECT *, sea_country_name AS country_name,
    nullif(regexp_extract(lower(source_url), '^.*?://([^/?#]*)', 1, 's'), '') AS host
  FROM current
  WHERE is_public_safety_signal AND event_date IS NOT NULL AND action_geo_feature_id IS NOT NULL AND action_geo_type <> '1'
),
gaps AS (
  SELECT *, coalesce(event_date - lag(event_date) OVER w, 99) > 1 AS begins FROM taken
  WINDOW w AS (PARTITION BY country_name, action_geo_feature_id, event_root_code ORDER BY event_date)
),
chained AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY country_name, action_geo_feature_id, event_root_code
    ORDER BY event_date RANGE UNBOUNDED PRECEDING) AS incident,
    count(*) OVER (PARTITION BY country_name, action_geo_feature_id, event_root_code, event_date) AS on_day
  FROM gaps
)
SELECT country_name, action_geo_feature_id, event_root_code, min(event_date) AS first_event_date,
  max(event_date) AS last_event_date, min(action_geo_full_name) AS place_name, count(*) AS event_signal_count,
  count(DISTINCT source_url) AS article_count, count(DISTINCT host) AS outlet_count,
  arg_min(event_date, (-on_day, event_date)) AS peak_date
FROM chained GROUP BY country_name, action_geo_feature_id, event_root_code, incident"""

EXPECTED_WEEKLY_COUNTS_SQL = _with(STAGED_CTES) + """, seen AS (
  SELECT sea_country_name AS country_name, event_week_start AS week_start_date,
    (DATE '2026-05-25' - event_week_start) // 7 AS age_weeks, CAST(date_trunc('week', date_added) AS DATE) AS delivered
  FROM staged WHERE event_date IS NOT NULL AND date_added < TIMESTAMP '2026-06-01'
),
counted AS (
  SELECT *, greatest((delivered - week_start_date) // 7, 0) AS delay FROM seen
  WHERE age_weeks >= 0 AND week_start_date >= (SELECT min(delivered) FROM seen)
),
growth AS (
  SELECT d, coalesce(count_if(delay <= d + 1) / nullif(count_if(delay <= d), 0), 1) AS growth
  FROM range(60) steps(d) JOIN counted ON age_weeks >= d + 1 GROUP BY d
)
SELECT country_name, week_start_date, CAST(age_weeks AS INTEGER) AS age_weeks, count(*) AS reported_count,
  count(*) * coalesce((SELECT product(growth) FROM growth WHERE d >= counted.age_weeks), 1) AS expected_count
FROM counted GROUP BY country_name, week_start_date, age_weeks"""

SPIKE_DRIVERS_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE, DIM_ACTOR_CTE) + """, flagged AS (
  SELECT * FROM (
    SELECT *, lag(week_start_date) OVER (PARTITION BY country_key ORDER BY week_start_date NULLS LAST) AS before
    FROM spike_mart)
  WHERE spike_flag = 'Possible spike'
),
driver_rows AS (
  SELECT country_key, event_week_start AS week, 'event_code' AS driver_type, event_code_key AS driver_value FROM fact
  UNION ALL SELECT country_key, event_week_start, 'province', action_geo_adm1_code FROM fact
  UNION ALL SELECT country_key, event_week_start, 'actor', actor1_key FROM fact
),
changes AS (
  SELECT f.country_name, f.week_start_date, r.driver_type, r.driver_value,
    count_if(r.week IS NOT DISTINCT FROM f.week_start_date) AS now,
    count_if(r.week IS NOT DISTINCT FROM f.before) AS earlier
  FROM flagged f JOIN driver_rows r ON r.country_key IS NOT DISTINCT FROM f.country_key
    AND (r.week IS NOT DISTINCT FROM f.week_start_date OR r.week IS NOT DISTINCT FROM f.before)
  GROUP BY ALL
)
SELECT country_name, week_start_date, driver_type, driver_value,
  CASE driver_type WHEN 'actor' THEN coalesce(actor_label, 'Unknown') ELSE driver_value END AS driver_label,
  CAST(now AS BIGINT) AS event_signal_count, CAST(earlier AS BIGINT) AS previous_event_signal_count,
  CAST(now - earlier AS BIGINT) AS event_signal_change,
  row_number() OVER (PARTITION BY country_name, week_start_date, driver_type
    ORDER BY now - earlier DESC, driver_value NULLS LAST) AS driver_rank
FROM changes LEFT JOIN (
  SELECT actor_key, min(coalesce(actor_name, actor_code, actor_country_code, 'Unknown')) AS actor_label
  FROM dim_actor GROUP BY actor_key)
ON driver_type = 'actor' AND driver_value = actor_key"""

_EARLIER_FEED = "FROM (SELECT * FROM event_export WHERE source_file < '20260501') e"
SPIKE_REVISIONS_SQL = _with(*_BASE, FACT_CTE, SPIKE_CTE) + f""", stored AS (
{REGIONAL_SPIKE_MONITOR_SQL.replace("FROM event_export e", _EARLIER_FEED)}
)
SELECT n.country_name, n.week_start_date, o.event_signal_count AS stored_event_signal_count, n.event_signal_count,
  n.event_signal_count - coalesce(o.event_signal_count, 0) AS added_event_signals,
  o.spike_flag AS stored_spike_flag, n.spike_flag
FROM spike_mart n LEFT JOIN stored o
  ON n.country_name IS NOT DISTINCT FROM o.country_name AND n.week_start_date IS NOT DISTINCT FROM o.week_start_date
WHERE n.event_signal_count IS DISTINCT FROM o.event_signal_count OR n.spike_flag IS DISTINCT FROM o.spike_flag"""
