"""Reference SQL (DuckDB dialect) stating what the loan-log jobs return.

Each constant is one statement over the view ``borrow_log``.  The estimate of
``distinct_keys_approx`` has no reference statement; the tests check its bounds instead.
"""

KEYS_CTE = r"""
WITH keyed AS (
  SELECT src_file, byte_offset, line, landed_at, split_part(line, ',', 1) AS key,
         regexp_full_match(line, ',+') AS only_commas
  FROM borrow_log),
counts AS (SELECT key, count(*) AS n FROM keyed WHERE NOT only_commas GROUP BY key)
"""

LOANS_CTE = r"""
WITH f AS (SELECT *, string_split(line, ',') AS p FROM borrow_log),
loans AS (
  SELECT src_file, byte_offset, landed_at, p[1] AS student_no, p[2] AS item,
         CAST(strptime(p[3], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, p[4] AS action
  FROM f
  WHERE len(p) >= 4 AND p[1] <> '' AND strpos(p[1], '"') = 0
    AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(p[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND p[4] IN ('BORROW', 'RENEW', 'RETURN'))
"""

FIRST_FIELD_SQL = KEYS_CTE + "SELECT src_file, byte_offset, key FROM keyed WHERE NOT only_commas"

COUNT_BY_KEY_SQL = KEYS_CTE + "SELECT key, n FROM counts"

COUNT_BY_KEY_MERGE_SQL = KEYS_CTE + """
SELECT key, count(*) AS n, min(landed_at) AS first_landed FROM keyed WHERE NOT only_commas GROUP BY key
"""

TOP_BORROWERS_SQL = KEYS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(key)) AS INTEGER) AS rank, key, n,
       n / (SELECT sum(n) FROM counts) AS share
FROM counts ORDER BY n DESC, encode(key) LIMIT 20
"""

KEY_COUNT_HISTOGRAM_SQL = KEYS_CTE + """
SELECT n, count(*) AS keys, n * count(*) AS lines FROM counts GROUP BY n
"""

LOAN_LOG_QUALITY_REPORT_SQL = KEYS_CTE + r"""
, classed AS (
  SELECT src_file, line,
         CASE WHEN length(line) = 0 THEN 'empty'
              WHEN only_commas THEN 'only_commas'
              WHEN regexp_replace(key, '^\x{FEFF}', '') = 'student_no' THEN 'headers'
              WHEN key = '' THEN 'empty_key'
              WHEN regexp_matches(key, '[ "''a-z]|[^\x00-\x7F]') THEN 'odd_key' END AS kind
  FROM keyed)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty,
       count(*) FILTER (WHERE kind = 'only_commas') AS only_commas,
       count(*) FILTER (WHERE kind = 'headers') AS headers,
       count(*) FILTER (WHERE kind = 'empty_key') AS empty_key,
       count(*) FILTER (WHERE kind = 'odd_key') AS odd_key,
       count(*) - count(DISTINCT line) AS repeated
FROM classed GROUP BY src_file
"""

LOANS_PER_STUDENT_MONTH_SQL = LOANS_CTE + """
SELECT student_no, CAST(date_trunc('month', event_time) AS DATE) AS month, action, count(*) AS n
FROM loans GROUP BY 1, 2, 3
"""

DISTINCT_ITEMS_PER_STUDENT_SQL = LOANS_CTE + """
SELECT student_no, count(*) AS lines,
       count(DISTINCT item) FILTER (WHERE action = 'BORROW') AS borrowed_items,
       count(DISTINCT item) AS items
FROM loans GROUP BY student_no
"""

LATE_LOAN_LINES_SQL = LOANS_CTE + """
, d AS (SELECT src_file, epoch_us(landed_at) - epoch_us(event_time) AS delay FROM loans)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE delay > 7 * 24 * 3600000000) AS late,
       CAST(floor(max(delay) / 3600000000) AS BIGINT) AS max_delay_hours
FROM d GROUP BY src_file
"""
