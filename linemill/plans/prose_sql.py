"""Reference SQL (DuckDB dialect) stating what the prose jobs return.

Each constant is one statement over the view ``prose_files``.  The tests run it in
DuckDB and compare the rows with the Spark job.  Jobs whose answers are approximate by
design (distinct-word estimates, heavy hitters) have no reference statement here.
"""

# Lines of every body, with 1-based number and byte offset; the shared prefix of the
# line-level statements below.
LINES_CTE = r"""
WITH pieces AS (
  SELECT path, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS a FROM prose_files),
raw AS (
  SELECT path, unnest(a) AS piece, generate_subscripts(a, 1) AS line_no FROM pieces),
lines AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS file, CAST(line_no AS BIGINT) AS line_no,
         CAST(sum(strlen(piece)) OVER (PARTITION BY path ORDER BY line_no) - strlen(piece) AS BIGINT)
           AS byte_offset,
         CASE WHEN line_no = 1
              THEN regexp_replace(regexp_replace(piece, '(\r\n|\r|\n)$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(piece, '(\r\n|\r|\n)$', '') END AS line
  FROM raw),
toks AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS w
  FROM lines)
"""

WORDS_CTE = r"""
WITH words AS (
  SELECT path, unnest(regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS word
  FROM prose_files),
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
"""

PAIRS = r"""
, pairs AS (
  SELECT path, line_no, file, byte_offset, CAST(i AS INT) AS pair_no, w[i] AS "first", w[i + 1] AS "second"
  FROM (SELECT *, unnest(range(1, len(w))) AS i FROM toks)),
bc AS (SELECT "first", "second", count(*) AS n FROM pairs GROUP BY 1, 2)
"""

WORD_COUNT_SQL = WORDS_CTE + "SELECT word, n FROM wc"

WORD_COUNTS_PER_FILE_SQL = WORDS_CTE + "SELECT path, word, count(*) AS n FROM words GROUP BY 1, 2"

TOP_WORDS_SQL = WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n FROM wc
QUALIFY rank <= 100
"""

WORD_LENGTH_HISTOGRAM_SQL = WORDS_CTE + """
SELECT CAST(length(word) AS INT) AS length, CAST(sum(n) AS BIGINT) AS occurrences,
       count(*) AS distinct_words
FROM wc GROUP BY 1
"""

SORTED_TEXT_EXPORT_SQL = WORDS_CTE + """
SELECT row_number() OVER (ORDER BY word) AS pos, word || chr(9) || CAST(n AS VARCHAR) AS text FROM wc
"""

FILE_LINES_SQL = LINES_CTE + "SELECT path, file, line_no, byte_offset, line FROM lines"

WHITESPACE_TOKENS_SQL = LINES_CTE + r"""
SELECT path, line_no, CAST(generate_subscripts(ws, 1) AS INT) AS word_no, unnest(ws) AS word
FROM (SELECT path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM lines)
"""

ADJACENT_PAIRS_SQL = LINES_CTE + PAIRS + """
SELECT path, line_no, pair_no, "first", "second" FROM pairs
"""

BIGRAM_COUNT_SQL = LINES_CTE + PAIRS + 'SELECT "first", "second", n FROM bc'

NEXT_WORD_PROBABILITY_SQL = LINES_CTE + PAIRS + """
SELECT "first", "second", n, CAST(sum(n) OVER (PARTITION BY "first") AS BIGINT) AS first_total,
       n / sum(n) OVER (PARTITION BY "first") AS p
FROM bc
"""

MOST_LIKELY_NEXT_WORD_SQL = LINES_CTE + PAIRS + """
SELECT "first", arg_min("second", (-n, "second")) AS "next", max(n) AS n, count(*) AS followers
FROM bc GROUP BY "first"
"""

PHRASE_LINES_SQL = LINES_CTE + PAIRS + """
, top AS (SELECT "first" AS a, "second" AS b FROM bc ORDER BY n DESC, "first", "second" LIMIT 1)
SELECT path, file, byte_offset, CAST(count(*) AS INT) AS hits
FROM pairs JOIN top ON pairs."first" = top.a AND pairs."second" = top.b
GROUP BY 1, 2, 3
"""

OFFSET_INDEX_SQL = LINES_CTE + """
SELECT word, string_agg(file || '@' || CAST(byte_offset AS VARCHAR), ';' ORDER BY file, byte_offset) AS postings
FROM (SELECT file, byte_offset, unnest(w) AS word FROM toks) GROUP BY word
"""

OFFSET_POSTINGS_SQL = LINES_CTE + """
SELECT word, path, file, byte_offset, CAST(count(*) AS INT) AS occurrences
FROM (SELECT path, file, byte_offset, unnest(w) AS word FROM toks) GROUP BY 1, 2, 3, 4
"""

REPEATED_LINES_SQL = LINES_CTE + """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM lines WHERE length(line) > 0 GROUP BY line HAVING count(*) >= 2
"""

FILE_TEXT_STATS_SQL = LINES_CTE + r"""
, per AS (SELECT path, count(*) AS lines, count(*) FILTER (WHERE length(line) = 0) AS blank_lines,
                 max(length(line)) AS longest FROM lines GROUP BY path)
SELECT f.path, CAST(coalesce(per.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(per.blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(len(regexp_extract_all(regexp_replace(f.body, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS BIGINT) AS words,
       CAST(length(f.body) AS BIGINT) AS chars, CAST(strlen(f.body) AS BIGINT) AS bytes,
       CAST(coalesce(per.longest, 0) AS BIGINT) AS longest_line
FROM prose_files f LEFT JOIN per ON f.path = per.path
"""

CORPUS_TOTALS_SQL = LINES_CTE + r"""
, per AS (SELECT path, count(*) AS lines FROM lines GROUP BY path),
words AS (
  SELECT unnest(regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS word
  FROM prose_files)
SELECT count(*) AS files,
       CAST((SELECT coalesce(sum(lines), 0) FROM per) AS BIGINT) AS lines,
       CAST((SELECT count(*) FROM words) AS BIGINT) AS words,
       CAST((SELECT count(DISTINCT word) FROM words) AS BIGINT) AS distinct_words,
       CAST(sum(strlen(body)) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE strlen(body) = 0) AS BIGINT) AS empty_files
FROM prose_files
"""

DUPLICATE_FILES_SQL = """
SELECT path, min(path) OVER (PARTITION BY body) AS group_first, count(*) OVER (PARTITION BY body) AS copies
FROM prose_files QUALIFY copies >= 2
"""

WORD_COUNT_MERGE_SQL = r"""
WITH words AS (
  SELECT CAST(landed_at AS DATE) AS day,
         unnest(regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS word
  FROM prose_files)
SELECT word, count(*) AS n, max(day) AS last_day FROM words GROUP BY word
"""
