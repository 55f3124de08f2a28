"""Reference SQL (DuckDB dialect) for the build, check and history jobs.

Each constant answers the same question as the job of the same name over the
landed tables registered as views ``incident_feed`` and ``pull_log``; they
share the staging prefix of :mod:`beatbook.plans.reports_sql`.
"""

from beatbook.plans.reports_sql import NULL_TOKEN, STAGED_CTES

RAW_FULL_RELOAD = STAGED_CTES + """
SELECT incident_number, offense_date, offense_description, offense_category, latitude, longitude,
       street_address, ward, precinct, council_district, reported_date, sys_id, sys_updated_at, pull_id, pulled_at
FROM state
"""

STAGE_INCIDENTS = STAGED_CTES + """
SELECT incident_id, offense_date, offense_datetime, offense_description, offense_category, latitude, longitude,
       street_address, ward, precinct, council_district
FROM staged
"""

BUILD_DIM_LOCATION = STAGED_CTES + "SELECT * FROM dim_location"

BUILD_DIM_OFFENSE = STAGED_CTES + "SELECT * FROM dim_offense"

BUILD_FCT_INCIDENTS = STAGED_CTES + """
SELECT incident_id, date_key, location_key, offense_key, offense_datetime, latitude, longitude, street_address,
       CAST(incident_count AS INTEGER) AS incident_count
FROM fct
"""

SURROGATE_KEY_CUSTOM = STAGED_CTES + """
SELECT ward, precinct, council_district, location_key AS standard_key,
  md5(coalesce(ward, '__null__') || '|' || coalesce(precinct, '__null__') || '|' || coalesce(council_district, '__null__')) AS custom_key,
  location_key = md5(coalesce(ward, '__null__') || '|' || coalesce(precinct, '__null__') || '|' || coalesce(council_district, '__null__')) AS same
FROM dim_location
"""

NULL_SAFE_LOOKUP = STAGED_CTES + """
SELECT s.incident_id, s.ward, s.precinct, s.council_district, d.location_key AS lookup_key,
  md5(coalesce(s.ward, '{tok}') || '-' || coalesce(s.precinct, '{tok}') || '-' || coalesce(s.council_district, '{tok}')) AS inline_key
FROM staged s LEFT JOIN dim_location d
  ON s.ward IS NOT DISTINCT FROM d.ward AND s.precinct IS NOT DISTINCT FROM d.precinct
 AND s.council_district IS NOT DISTINCT FROM d.council_district
""".replace("{tok}", NULL_TOKEN)

SEQUENTIAL_KEY = STAGED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY offense_category NULLS FIRST, offense_description NULLS FIRST) AS INTEGER) AS offense_seq,
       offense_key, offense_category, offense_description
FROM dim_offense
"""

RECLASSIFY_OFFENSES = STAGED_CTES + """
, upd AS (SELECT CASE WHEN offense_description = 'shoplifting' THEN 'property crime' ELSE offense_category END AS offense_category,
                 offense_description FROM staged)
SELECT md5(coalesce(offense_category, '{tok}') || '-' || coalesce(offense_description, '{tok}')) AS offense_key,
       offense_category, offense_description
FROM (SELECT DISTINCT offense_category, offense_description FROM upd)
""".replace("{tok}", NULL_TOKEN)

CHECK_ACCEPTED_VALUES = STAGED_CTES + """
SELECT offense_category, count(*) AS n_records FROM staged
WHERE offense_category IS NOT NULL AND offense_category NOT IN ('theft', 'assault', 'burglary', 'robbery', 'fraud',
  'vandalism', 'drugs', 'weapons', 'traffic', 'disorder', 'motor vehicle theft', 'trespass')
GROUP BY 1
"""

DUPLICATE_INCIDENT_REPORT = """
SELECT incident_number, count(*) AS landed_rows, count(DISTINCT sys_updated_at) AS versions,
  count(DISTINCT f.pull_id) AS loads, count(DISTINCT sys_id) AS sys_ids, min(pulled_at) AS first_load, max(pulled_at) AS last_load
FROM incident_feed f WHERE f.pull_id IN (SELECT pull_id FROM pull_log WHERE status = 'ok') AND incident_number IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

SOURCE_FRESHNESS = """
SELECT max(pulled_at) AS newest_load,
  CAST(floor(epoch(TIMESTAMP '2026-01-05 00:00:00' - max(pulled_at)) / 3600) AS BIGINT) AS age_hours,
  CASE WHEN TIMESTAMP '2026-01-05 00:00:00' - max(pulled_at) > INTERVAL 15 DAY THEN 'error'
       WHEN TIMESTAMP '2026-01-05 00:00:00' - max(pulled_at) > INTERVAL 8 DAY THEN 'warn' ELSE 'pass' END AS status
FROM incident_feed WHERE pull_id IN (SELECT pull_id FROM pull_log WHERE status = 'ok')
"""

LOAD_VOLUME_REPORT = """
WITH landed AS (SELECT pull_id, count(*) AS landed_rows, count(DISTINCT sys_id) AS distinct_rows FROM incident_feed GROUP BY 1),
v AS (SELECT DISTINCT ON (sys_id, f.pull_id) sys_id, f.pull_id, sys_updated_at FROM incident_feed f
      WHERE f.pull_id IN (SELECT pull_id FROM pull_log WHERE status = 'ok')),
k AS (SELECT pull_id,
        CASE WHEN lag(pull_id) OVER w IS NULL THEN 'new'
             WHEN lag(sys_updated_at) OVER w = sys_updated_at THEN 'resent' ELSE 'changed' END AS kind
      FROM v WINDOW w AS (PARTITION BY sys_id ORDER BY pull_id)),
c AS (SELECT pull_id, count(*) FILTER (WHERE kind = 'new') AS n, count(*) FILTER (WHERE kind = 'changed') AS ch,
             count(*) FILTER (WHERE kind = 'resent') AS rs FROM k GROUP BY 1)
SELECT l.pull_id, l.status, coalesce(landed_rows, 0) AS landed_rows, coalesce(distinct_rows, 0) AS distinct_rows,
  CASE WHEN l.status = 'ok' THEN coalesce(n, 0) END AS new_rows,
  CASE WHEN l.status = 'ok' THEN coalesce(ch, 0) END AS changed_rows,
  CASE WHEN l.status = 'ok' THEN coalesce(rs, 0) END AS resent_rows,
  coalesce(landed_rows, 0) - coalesce(distinct_rows, 0) AS exact_copies
FROM pull_log l LEFT JOIN landed USING (pull_id) LEFT JOIN c USING (pull_id)
"""

_CATEGORY_HISTORY = r"""
WITH runs AS (
  SELECT DISTINCT f.pull_id AS run_id, f.pulled_at AS run_ts,
    nullif(lower(regexp_replace(offense_description, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS d,
    nullif(lower(regexp_replace(offense_category, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS c
  FROM incident_feed f WHERE f.pull_id IN (SELECT pull_id FROM pull_log WHERE status = 'ok')
),
src AS (SELECT * FROM runs WHERE d IS NOT NULL),
bad AS (SELECT run_id FROM src GROUP BY run_id, d HAVING count(*) > 1),
good_runs AS (SELECT * FROM src WHERE run_id NOT IN (SELECT run_id FROM bad)),
seq AS (SELECT *, lag(run_id) OVER w AS prev_run, lag(c) OVER w AS prev_c FROM good_runs
        WINDOW w AS (PARTITION BY d ORDER BY run_id)),
starts AS (SELECT d, c, run_ts AS valid_from FROM seq WHERE prev_run IS NULL OR c IS DISTINCT FROM prev_c),
hist AS (
  SELECT d AS offense_description, c AS offense_category,
    md5(d || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
    valid_from AS updated_at, valid_from,
    lead(valid_from) OVER (PARTITION BY d ORDER BY valid_from) AS valid_to
  FROM starts
)
"""

SNAPSHOT_OFFENSE_CATEGORIES = _CATEGORY_HISTORY + "SELECT * FROM hist"

SCD2_CURRENT = _CATEGORY_HISTORY + """
SELECT offense_description, offense_category, valid_from FROM hist WHERE valid_to IS NULL
"""

SCD2_AS_OF = _CATEGORY_HISTORY + """
SELECT offense_description, offense_category, valid_from, valid_to FROM hist
WHERE valid_from <= TIMESTAMP '2025-01-01 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01 00:00:00')
"""

SCD2_HISTORY = _CATEGORY_HISTORY + """
SELECT CAST(row_number() OVER (ORDER BY valid_from) AS INTEGER) AS version_no, offense_category, valid_from, valid_to
FROM hist WHERE offense_description = 'shoplifting'
"""

SCD2_TIMESTAMP = r"""
WITH rows AS (
  SELECT DISTINCT ON (sys_id, f.pull_id) f.pull_id AS run_id, sys_id, incident_number,
    nullif(lower(regexp_replace(offense_category, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS offense_category,
    nullif(lower(regexp_replace(offense_description, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS offense_description,
    TRY_CAST(regexp_replace(replace(sys_updated_at, 'T', ' '), '[zZ]$', '') AS TIMESTAMP) AS updated
  FROM incident_feed f WHERE f.pull_id IN (SELECT pull_id FROM pull_log WHERE status = 'ok')
),
seq AS (SELECT *, max(updated) OVER w AS seen, count(*) OVER w AS n FROM rows
        WINDOW w AS (PARTITION BY sys_id ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
starts AS (SELECT * FROM seq WHERE n = 0 OR updated > seen)
SELECT sys_id, incident_number, offense_category, offense_description,
  md5(sys_id || '-' || strftime(updated, '%Y-%m-%d %H:%M:%S')) AS scd_id, updated AS updated_at, updated AS valid_from,
  lead(updated) OVER (PARTITION BY sys_id ORDER BY updated) AS valid_to
FROM starts
"""

SCD2_ASOF_JOIN = STAGED_CTES.rstrip() + ", " + _CATEGORY_HISTORY.strip()[len("WITH "):] + """
SELECT s.incident_id, s.offense_description, s.offense_datetime, h.offense_category AS category_then,
       s.offense_category AS category_now
FROM staged s LEFT JOIN hist h
  ON s.offense_description = h.offense_description AND h.valid_from <= s.offense_datetime
 AND (h.valid_to IS NULL OR h.valid_to > s.offense_datetime)
"""

RECLASSIFICATION_IMPACT = STAGED_CTES.rstrip() + ", " + _CATEGORY_HISTORY.strip()[len("WITH "):] + """
, per AS (SELECT offense_description, CAST(count(*) AS INTEGER) AS versions,
                 max(offense_category) FILTER (WHERE valid_to IS NULL) AS current_category
          FROM hist GROUP BY 1 HAVING count(*) > 1)
SELECT p.offense_description, p.versions, p.current_category,
  count(s.offense_description) AS incidents,
  count(*) FILTER (WHERE s.offense_description IS NOT NULL AND s.offense_category IS DISTINCT FROM p.current_category) AS stale_incidents
FROM per p LEFT JOIN staged s ON s.offense_description = p.offense_description
GROUP BY 1, 2, 3
"""

QUALITY_BY_LOAD = STAGED_CTES.replace(
    """state AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY sys_id ORDER BY pull_id DESC) AS _rn
    FROM incident_feed f WHERE pull_id IN (SELECT pull_id FROM ok)
  ) WHERE _rn = 1
)""",
    """state AS (
  SELECT DISTINCT ON (sys_id, pull_id) * FROM incident_feed WHERE pull_id IN (SELECT pull_id FROM ok)
)""",
).replace("    sys_id, reported_date\n  FROM q", "    sys_id, reported_date, pull_id, pulled_at\n  FROM q") + """
SELECT o.pull_id, any_value(o.pulled_at) AS pulled_at, count(s.pull_id) AS rows_in_load,
  count(s.pull_id) FILTER (WHERE incident_id IS NULL) AS missing_incident_id,
  count(s.pull_id) FILTER (WHERE offense_datetime IS NULL) AS unreadable_offense_time,
  count(s.pull_id) FILTER (WHERE offense_datetime > s.pulled_at) AS offense_after_load,
  count(s.pull_id) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
  count(s.pull_id) FILTER (WHERE offense_description IS NULL) AS blank_description,
  count(s.pull_id) FILTER (WHERE incident_id IS NULL OR offense_datetime IS NULL)::DOUBLE
    / nullif(count(s.pull_id), 0) AS failing_share
FROM pull_log o LEFT JOIN staged s USING (pull_id) WHERE o.status = 'ok' GROUP BY 1
"""
