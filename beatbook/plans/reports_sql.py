"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the landed tables registered as views
named ``incident_feed`` and ``pull_log``. They restate the staging rules in
plain SQL so the Spark reports can be compared with an independent engine.
The shared prefix ``STAGED_CTES`` defines ``state`` (the source state),
``staged`` (staging with ``sys_id`` and ``reported_date`` carried along),
``fct``, ``dim_date``, ``dim_location`` and ``dim_offense``.
"""

NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

STAGED_CTES = r"""
WITH ok AS (SELECT pull_id FROM pull_log WHERE status = 'ok'),
state AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY sys_id ORDER BY pull_id DESC) AS _rn
    FROM incident_feed f WHERE pull_id IN (SELECT pull_id FROM ok)
  ) WHERE _rn = 1
),
p AS (
  SELECT s.*,
    regexp_extract(regexp_replace(offense_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
      '^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|/([0-9]{2})/([0-9]{2}))(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,6}))?)?$',
      ['y','m1','d1','m2','d2','hh','mi','ss','fr']) AS g,
    regexp_matches(regexp_replace(offense_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
      '^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|/([0-9]{2})/([0-9]{2}))(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,6}))?)?$') AS ts_ok
  FROM state s
),
q AS (
  SELECT p.*,
    CASE WHEN ts_ok AND g.y <> '0000'
          AND coalesce(nullif(g.hh, ''), '00')::int < 24
          AND coalesce(nullif(g.mi, ''), '00')::int < 60
          AND coalesce(nullif(g.ss, ''), '00')::int < 60
    THEN TRY_CAST(g.y || '-' || coalesce(nullif(g.m1, ''), g.m2) || '-' || coalesce(nullif(g.d1, ''), g.d2)
                  || ' ' || coalesce(nullif(g.hh, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00')
                  || ':' || coalesce(nullif(g.ss, ''), '00') || '.' || rpad(g.fr, 6, '0') AS TIMESTAMP)
    END AS odt
  FROM p
),
staged AS (
  SELECT
    incident_number AS incident_id,
    CAST(odt AS DATE) AS offense_date,
    odt AS offense_datetime,
    nullif(lower(regexp_replace(offense_description, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS offense_description,
    nullif(lower(regexp_replace(offense_category, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS offense_category,
    nullif(CASE WHEN regexp_matches(trim(latitude), '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(latitude) AS DOUBLE) END, 0) AS latitude,
    nullif(CASE WHEN regexp_matches(trim(longitude), '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(longitude) AS DOUBLE) END, 0) AS longitude,
    nullif(lower(regexp_replace(street_address, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS street_address,
    nullif(lower(regexp_replace(ward, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS ward,
    nullif(lower(regexp_replace(precinct, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS precinct,
    nullif(lower(regexp_replace(council_district, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS council_district,
    sys_id, reported_date
  FROM q
),
fct AS (
  SELECT incident_id,
    CAST(year(offense_date) * 10000 + month(offense_date) * 100 + day(offense_date) AS INTEGER) AS date_key,
    md5(coalesce(ward, '{tok}') || '-' || coalesce(precinct, '{tok}') || '-' || coalesce(council_district, '{tok}')) AS location_key,
    md5(coalesce(offense_category, '{tok}') || '-' || coalesce(offense_description, '{tok}')) AS offense_key,
    offense_datetime, latitude, longitude, street_address, 1 AS incident_count
  FROM staged
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%B') AS month_name,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_of_year
  FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
dim_location AS (
  SELECT md5(coalesce(ward, '{tok}') || '-' || coalesce(precinct, '{tok}') || '-' || coalesce(council_district, '{tok}')) AS location_key,
    ward, precinct, council_district
  FROM (SELECT DISTINCT ward, precinct, council_district FROM staged)
),
dim_offense AS (
  SELECT md5(coalesce(offense_category, '{tok}') || '-' || coalesce(offense_description, '{tok}')) AS offense_key,
    offense_category, offense_description
  FROM (SELECT DISTINCT offense_category, offense_description FROM staged)
)
""".replace("{tok}", NULL_TOKEN)

INCIDENTS_BY_YEAR_CATEGORY = STAGED_CTES + """
SELECT CAST(d.year AS INTEGER) AS year, o.offense_category, CAST(sum(f.incident_count) AS BIGINT) AS incident_count
FROM fct f JOIN dim_date d USING (date_key) JOIN dim_offense o USING (offense_key)
WHERE d.year BETWEEN 2022 AND 2024 AND o.offense_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 LIMIT 20
"""

CATEGORY_COUNTS = STAGED_CTES + """
SELECT offense_category, count(*) AS incidents FROM staged GROUP BY 1
"""

COLUMN_AVERAGES = STAGED_CTES + """
SELECT avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude FROM staged
"""

SLICE_COUNT = STAGED_CTES + """
SELECT CAST(coalesce(sum(f.incident_count), 0) AS BIGINT) AS incidents
FROM fct f JOIN dim_date d USING (date_key) JOIN dim_location l USING (location_key) JOIN dim_offense o USING (offense_key)
WHERE o.offense_category = 'theft' AND l.ward = '5' AND d.year = 2024 AND d.quarter = 3
"""

HOURLY_PROFILE = STAGED_CTES + """
SELECT CAST(hour(f.offense_datetime) AS INTEGER) AS hour_of_day, o.offense_category,
       CAST(sum(f.incident_count) AS BIGINT) AS incidents
FROM fct f JOIN dim_offense o USING (offense_key)
WHERE f.offense_datetime IS NOT NULL GROUP BY 1, 2
"""

YOY_CHANGE = STAGED_CTES + """
, c AS (
  SELECT l.precinct, d.year, sum(f.incident_count) AS n
  FROM fct f JOIN dim_date d USING (date_key) JOIN dim_location l USING (location_key) JOIN dim_offense o USING (offense_key)
  WHERE o.offense_category = 'theft' AND l.precinct IS NOT NULL AND d.year BETWEEN 2019 AND 2025
  GROUP BY 1, 2
),
grid AS (SELECT DISTINCT precinct, y.year FROM c, range(2019, 2026) y(year)),
full_counts AS (
  SELECT g.precinct, g.year, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (precinct, year)
),
ch AS (
  SELECT a.precinct, CAST(a.year AS INTEGER) AS year, CAST(b.n AS BIGINT) AS prev_count,
         CAST(a.n AS BIGINT) AS year_count, CAST(a.n - b.n AS BIGINT) AS change
  FROM full_counts a JOIN full_counts b ON a.precinct = b.precinct AND b.year = a.year - 1
)
SELECT * FROM ch WHERE abs(change) = (SELECT max(abs(change)) FROM ch)
"""

THEFT_SHARE_BY_WARD = STAGED_CTES + """
SELECT ward,
  count(*) FILTER (WHERE year(offense_date) = 2025) AS incidents_2025,
  count(*) FILTER (WHERE year(offense_date) = 2025 AND offense_category = 'theft') AS theft_2025,
  CASE WHEN count(*) FILTER (WHERE year(offense_date) = 2025) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE year(offense_date) = 2025 AND offense_category = 'theft'))::DOUBLE
            / count(*) FILTER (WHERE year(offense_date) = 2025) END AS theft_share
FROM staged GROUP BY ward
"""

CATEGORY_YEAR_PIVOT = STAGED_CTES + """
SELECT o.offense_category,
""" + ",\n".join(
    f"  CAST(coalesce(sum(f.incident_count) FILTER (WHERE d.year = {y}), 0) AS BIGINT) AS y{y}"
    for y in range(2019, 2026)
) + """
FROM fct f JOIN dim_date d USING (date_key) JOIN dim_offense o USING (offense_key)
WHERE o.offense_category IS NOT NULL AND d.year BETWEEN 2019 AND 2025
GROUP BY 1
"""

_SPINE = """
, bounds AS (SELECT min(offense_date) AS first, max(offense_date) AS last FROM staged WHERE offense_date <= DATE '2025-12-29'),
spine AS (SELECT CAST(d AS DATE) AS date_day FROM bounds, range(bounds.first, bounds.last + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
daily AS (SELECT offense_date AS date_day, count(*) AS n FROM staged WHERE offense_date IS NOT NULL GROUP BY 1)
"""

DATE_SPINE = STAGED_CTES + _SPINE + "SELECT date_day FROM spine"

DAILY_COUNTS_GAPLESS = STAGED_CTES + _SPINE + """
SELECT s.date_day, CAST(coalesce(d.n, 0) AS BIGINT) AS incidents FROM spine s LEFT JOIN daily d USING (date_day)
"""

ROLLING_7DAY_COUNTS = STAGED_CTES + _SPINE + """
SELECT s.date_day, CAST(coalesce(d.n, 0) AS BIGINT) AS incidents,
  CAST((SELECT coalesce(sum(d2.n), 0) FROM daily d2
        WHERE d2.date_day BETWEEN s.date_day - 6 AND s.date_day
          AND d2.date_day >= (SELECT first FROM bounds)) AS BIGINT) AS incidents_7d
FROM spine s LEFT JOIN daily d USING (date_day)
"""

TOP_ADDRESSES = STAGED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, street_address) AS INTEGER) AS address_rank,
       street_address, count(*) AS incidents
FROM staged WHERE street_address IS NOT NULL GROUP BY street_address
ORDER BY incidents DESC, street_address LIMIT 10
"""

PRECINCT_RANK_BY_YEAR = STAGED_CTES + """
, c AS (SELECT CAST(year(offense_date) AS INTEGER) AS year, precinct, count(*) AS incidents
        FROM staged WHERE precinct IS NOT NULL AND year(offense_date) BETWEEN 2019 AND 2025 GROUP BY 1, 2)
SELECT year, precinct, incidents,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS incident_rank
FROM c
"""

WEEKDAY_PROFILE = STAGED_CTES + """
SELECT d.day_of_week, d.day_name, d.is_weekend, CAST(sum(f.incident_count) AS BIGINT) AS incidents,
  sum(f.incident_count)::DOUBLE / sum(sum(f.incident_count)) OVER () AS share
FROM fct f JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3
"""

COORDINATE_QUALITY_BY_PRECINCT = STAGED_CTES + """
SELECT precinct, count(*) AS incidents,
  count(*) FILTER (WHERE latitude IS NULL) AS missing_latitude,
  count(*) FILTER (WHERE longitude IS NULL) AS missing_longitude,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_any,
  (count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL))::DOUBLE / count(*) AS missing_share
FROM staged GROUP BY precinct
"""

HOT_SPOT_GRID = STAGED_CTES + """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS incidents
FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2 ORDER BY incidents DESC, lat_cell, lon_cell LIMIT 20
"""

MONTHLY_TREND_BY_DISTRICT = STAGED_CTES + """
, m AS (SELECT council_district, CAST(year(offense_date) * 100 + month(offense_date) AS INTEGER) AS offense_month, count(*) AS n
        FROM staged WHERE year(offense_date) BETWEEN 2019 AND 2025 GROUP BY 1, 2),
months AS (SELECT CAST(y * 100 + mm AS INTEGER) AS offense_month FROM range(2019, 2026) a(y), range(1, 13) b(mm)),
grid AS (SELECT d.council_district, months.offense_month FROM (SELECT DISTINCT council_district FROM m) d, months),
g AS (SELECT grid.council_district, grid.offense_month, CAST(coalesce(m.n, 0) AS BIGINT) AS incidents
      FROM grid LEFT JOIN m ON grid.council_district IS NOT DISTINCT FROM m.council_district AND grid.offense_month = m.offense_month)
SELECT council_district, offense_month, incidents,
  incidents - lag(incidents) OVER (PARTITION BY council_district ORDER BY offense_month) AS change
FROM g
"""

_LAGS = """
, lags AS (
  SELECT offense_category, date_diff('day', offense_date, TRY_CAST(
      CASE WHEN regexp_matches(reported_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN reported_date END AS DATE)) AS lag_days
  FROM staged
)
"""

REPORT_LAG_BY_CATEGORY = STAGED_CTES + _LAGS + """
SELECT offense_category, count(*) AS lag_rows, avg(lag_days) AS avg_lag, CAST(max(lag_days) AS INTEGER) AS max_lag,
  count(*) FILTER (WHERE lag_days > 7) AS late_rows
FROM lags WHERE lag_days IS NOT NULL GROUP BY 1
"""

COLUMN_NULL_PROFILE = STAGED_CTES + r"""
, long AS (
  UNPIVOT (SELECT incident_number, offense_date, offense_description, offense_category, latitude, longitude,
                  street_address, ward, precinct, council_district, reported_date, sys_id, sys_updated_at FROM state)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
names AS (SELECT unnest(['incident_number','offense_date','offense_description','offense_category','latitude',
                         'longitude','street_address','ward','precinct','council_district','reported_date',
                         'sys_id','sys_updated_at']) AS column_name),
n AS (SELECT count(*) AS rows FROM state),
nn AS (SELECT column_name, count(*) AS non_null,
         count(*) FILTER (WHERE regexp_matches(value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows,
         count(DISTINCT value) AS distinct_values
       FROM long GROUP BY 1)
SELECT names.column_name, (SELECT rows FROM n) - coalesce(nn.non_null, 0) AS null_rows,
  coalesce(nn.blank_rows, 0) AS blank_rows, coalesce(nn.distinct_values, 0) AS distinct_values
FROM names LEFT JOIN nn USING (column_name)
"""
