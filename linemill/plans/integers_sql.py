"""Reference SQL (DuckDB dialect) stating what the integer and pair jobs return.

Each constant is one statement over the views ``int_values`` and ``int_pairs``.  The
approximate percentiles have no reference statement; the tests check their rank error.
"""

VALUES_CTE = r"""
WITH parsed AS (
  SELECT src_file, byte_offset, line, split_part(src_file, '/', 1) AS input,
         CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value
  FROM int_values),
vals AS (SELECT src_file, byte_offset, input, value FROM parsed WHERE value IS NOT NULL)
"""

PAIRS_CTE = r"""
WITH toks AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM int_pairs),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS "first",
            CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS "second"
  FROM toks),
pairs AS (SELECT src_file, byte_offset, "first", "second" FROM parsed WHERE "first" IS NOT NULL AND "second" IS NOT NULL)
"""

PARSE_INTS_SQL = VALUES_CTE + "SELECT src_file, byte_offset, input, value FROM vals"

RANKED_SORT_SQL = VALUES_CTE + "SELECT row_number() OVER (ORDER BY value) AS pos, value FROM vals"

VALUE_FREQUENCIES_SQL = VALUES_CTE + """
SELECT value, count(*) AS n, count(*) FILTER (WHERE input = 'in1') AS n_in1,
       count(*) FILTER (WHERE input = 'in2') AS n_in2, count(*) FILTER (WHERE input = 'in3') AS n_in3
FROM vals GROUP BY value
"""

VALUE_MEDIAN_SQL = VALUES_CTE + """
, r AS (SELECT value, row_number() OVER (ORDER BY value) AS pos, count(*) OVER () AS n FROM vals)
SELECT max(n) AS n, min(value) AS min_value, max(value) AS max_value,
       max(value) FILTER (WHERE pos = (n + 1) // 2) AS lower_median,
       max(value) FILTER (WHERE pos = n // 2 + 1) AS upper_median
FROM r
"""

VALUE_BUCKET_COUNTS_SQL = VALUES_CTE + """
, b AS (SELECT CAST(floor((value + 2147483648) / 16777216) AS INTEGER) AS bucket, count(*) AS n,
               min(value) AS min_value, max(value) AS max_value FROM vals GROUP BY 1)
SELECT bucket, n, min_value, max_value,
       CAST(coalesce(sum(n) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS BIGINT)
         AS first_pos
FROM b
"""

INT_INPUT_QUALITY_REPORT_SQL = r"""
WITH v AS (
  SELECT src_file, line, [line] AS t,
         regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL AS ok
  FROM int_values),
p AS (
  SELECT src_file, line, t,
         regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
         AND regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL AS ok
  FROM (SELECT src_file, line,
               CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS t
        FROM int_pairs)),
both_kinds AS (
  SELECT 'value' AS kind, src_file, line, t[1] AS t1, NULL AS t2, 1 AS width, coalesce(ok, false) AS ok FROM v
  UNION ALL
  SELECT 'pair', src_file, line, t[1], t[2], 2, coalesce(ok, false) FROM p),
classed AS (
  SELECT *,
    CASE WHEN ok THEN 'valid'
         WHEN length(line) = 0 THEN 'empty'
         WHEN (t1 IS NOT NULL AND NOT regexp_full_match(t1, '[+-]?[0-9]+'))
           OR (width = 2 AND t2 IS NOT NULL AND NOT regexp_full_match(t2, '[+-]?[0-9]+')) THEN 'not_integer'
         WHEN (t1 IS NOT NULL AND try_cast(ltrim(t1, '+') AS INTEGER) IS NULL)
           OR (width = 2 AND t2 IS NOT NULL AND try_cast(ltrim(t2, '+') AS INTEGER) IS NULL) THEN 'out_of_range'
         ELSE 'other' END AS cls
  FROM both_kinds)
SELECT src_file, kind, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'valid') AS valid, count(*) FILTER (WHERE cls = 'empty') AS empty,
       count(*) FILTER (WHERE cls = 'not_integer') AS not_integer,
       count(*) FILTER (WHERE cls = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE cls = 'other') AS other
FROM classed GROUP BY src_file, kind
"""

PARSE_INT_PAIRS_SQL = PAIRS_CTE + 'SELECT src_file, byte_offset, "first", "second" FROM pairs'

MAX_PER_KEY_SQL = PAIRS_CTE + """
SELECT "first", max("second") AS "second", CAST(("first" & 2147483647) % 3 AS INTEGER) AS shard
FROM pairs GROUP BY 1
"""

SECONDARY_SORT_SQL = PAIRS_CTE + """
SELECT row_number() OVER (ORDER BY "first", "second") AS pos, "first", "second" FROM pairs
"""

TOP_N_PER_KEY_SQL = PAIRS_CTE + """
SELECT "first", CAST(row_number() OVER (PARTITION BY "first" ORDER BY "second" DESC) AS INTEGER) AS rank, "second"
FROM pairs QUALIFY rank <= 3
"""

PAIR_KEY_STATS_SQL = PAIRS_CTE + """
SELECT "first", count(*) AS rows, min("second") AS min_second, max("second") AS max_second,
       count(DISTINCT "second") AS distinct_seconds, CAST(sum("second") AS BIGINT) AS sum_second
FROM pairs GROUP BY 1
"""

VALUES_PER_KEY_SQL = PAIRS_CTE + """
SELECT "first", list("second" ORDER BY "second") AS seconds FROM pairs GROUP BY 1
"""

DISTINCT_PAIRS_SQL = PAIRS_CTE + """
SELECT "first", "second", count(*) AS lines FROM pairs GROUP BY 1, 2
"""

PAIR_SHARDS_SQL = PAIRS_CTE + """
SELECT CAST(("first" & 2147483647) % 3 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY ("first" & 2147483647) % 3 ORDER BY "first", "second" DESC) AS pos,
       "first", "second"
FROM pairs
"""
