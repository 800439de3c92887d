"""Reference SQL (DuckDB dialect) stating what the weather jobs return.

Each constant is one statement over the view ``weather_obs``.  Approximate quantiles
have no reference statement; the tests check their rank error instead.
"""

RECORDS_CTE = r"""
WITH parsed AS (
  SELECT src_file, byte_offset, record, landed_at,
         length(record) >= 93 AND regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+') AS ok,
         substr(record, 5, 6) AS station, substr(record, 16, 4) AS "year",
         CAST(try_strptime(substr(record, 16, 8), '%Y%m%d') AS DATE) AS obs_date,
         CASE WHEN length(record) >= 93 AND regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+')
              THEN CAST(substr(record, 88, 5) AS INTEGER) END AS temperature,
         substr(record, 93, 1) AS quality
  FROM weather_obs),
valid AS (
  SELECT * FROM parsed WHERE ok AND temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')),
dvalid AS (SELECT DISTINCT ON (src_file, byte_offset) * FROM valid)
"""

PARSE_WEATHER_SQL = RECORDS_CTE + """
SELECT src_file, byte_offset, station, "year", obs_date, temperature, quality
FROM parsed WHERE ok AND obs_date IS NOT NULL
"""

VALID_READINGS_SQL = RECORDS_CTE + """
SELECT src_file, byte_offset, station, "year", temperature, quality FROM valid
"""

MAX_TEMPERATURE_SQL = RECORDS_CTE + 'SELECT "year", max(temperature) AS max_temperature FROM valid GROUP BY 1'

MIN_TEMPERATURE_SQL = RECORDS_CTE + """
SELECT "year", min(temperature) AS min_temperature, count(*) AS readings FROM valid GROUP BY 1
"""

STATION_YEAR_EXTREMES_SQL = RECORDS_CTE + """
SELECT station, "year", max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       avg(temperature) AS mean_temperature, count(*) AS readings
FROM dvalid GROUP BY 1, 2
"""

MONTHLY_CLIMATOLOGY_SQL = RECORDS_CTE + """
SELECT station, CAST(substr(record, 20, 2) AS INTEGER) AS month, avg(temperature) AS mean_temperature,
       stddev_samp(temperature) AS stddev_temperature, count(DISTINCT "year") AS years, count(*) AS readings
FROM dvalid GROUP BY 1, 2
"""

RECORD_HOLDERS_SQL = RECORDS_CTE + """
, m AS (SELECT "year", max(temperature) AS mx FROM valid GROUP BY 1)
SELECT v."year", station, m.mx AS max_temperature, count(DISTINCT substr(record, 16, 12)) AS times
FROM valid v JOIN m ON v."year" = m."year" AND v.temperature = m.mx GROUP BY 1, 2, 3
"""

READING_QUALITY_REPORT_SQL = RECORDS_CTE + """
SELECT src_file,
       CASE WHEN min("year") FILTER (WHERE ok) = max("year") FILTER (WHERE ok) THEN min("year") FILTER (WHERE ok) END
         AS "year",
       count(*) AS records, count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE ok AND temperature = 9999) AS missing,
       count(*) FILTER (WHERE ok AND temperature <> 9999 AND quality NOT IN ('0', '1', '4', '5', '9')) AS bad_quality,
       count(*) FILTER (WHERE ok AND temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS valid
FROM parsed GROUP BY src_file
"""

DISTINCT_OBSERVATIONS_SQL = RECORDS_CTE + """
SELECT substr(record, 5, 23) AS obs_key, station, temperature, quality, src_file,
       count(*) OVER (PARTITION BY substr(record, 5, 23)) AS copies
FROM parsed WHERE ok AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY substr(record, 5, 23)
                           ORDER BY landed_at DESC, src_file DESC, byte_offset DESC) = 1
"""

# Only (pos, temperature) is fixed: which of several equal readings takes which place is
# not, so this statement is compared with the job's first two columns.
GLOBAL_ROW_NUMBER_POSITIONS_SQL = RECORDS_CTE + """
SELECT row_number() OVER (ORDER BY temperature) AS pos, temperature FROM valid
"""

STATION_TREND_SQL = RECORDS_CTE + """
, y AS (SELECT station, CAST("year" AS DOUBLE) AS x, avg(temperature) AS m FROM dvalid GROUP BY 1, 2)
SELECT station, regr_slope(m, x) AS slope, regr_intercept(m, x) AS intercept, count(*) AS years,
       regr_r2(m, x) AS r2
FROM y GROUP BY station HAVING count(*) >= 10
"""

MAX_TEMPERATURE_MERGE_SQL = RECORDS_CTE + """
SELECT "year", max(temperature) AS max_temperature, count(DISTINCT src_file) AS files FROM valid GROUP BY 1
"""

DAILY_STATION_MAX_SQL = RECORDS_CTE + """
SELECT station, obs_date AS day, max(temperature) AS max_temperature, count(*) AS readings
FROM valid GROUP BY 1, 2
"""

LATE_WEATHER_FILES_SQL = RECORDS_CTE + """
, files AS (
  SELECT src_file, min(landed_at) AS landed, max("year") AS "year"
  FROM parsed WHERE ok AND obs_date IS NOT NULL GROUP BY 1),
held AS (
  SELECT f.src_file, f.landed, f."year", (SELECT max(g."year") FROM files g WHERE g.landed < f.landed) AS newest_year
  FROM files f)
SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS landing_day, src_file, "year", newest_year
FROM held WHERE "year" < newest_year
"""
