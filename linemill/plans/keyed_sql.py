"""Reference SQL (DuckDB dialect) stating what the keyed-document jobs return.

Each constant is one statement over the view ``keyed_docs``; the tests compare it with
the Spark job.
"""

DOCS_CTE = r"""
WITH toks AS (
  SELECT src_file, byte_offset, line, landed_at,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM keyed_docs),
docs AS (
  SELECT src_file, byte_offset, landed_at, t[1] AS doc_id, t[2:] AS words FROM toks WHERE len(t) > 0),
occ AS (
  SELECT doc_id, src_file, byte_offset, CAST(generate_subscripts(words, 1) AS INT) AS position,
         unnest(words) AS word
  FROM docs),
tp AS (SELECT word, doc_id, count(*) AS tf FROM occ GROUP BY 1, 2)
"""

PARSE_KEYED_DOCS_SQL = DOCS_CTE + "SELECT src_file, byte_offset, doc_id, words FROM docs"

SPACE_TOKENS_SQL = DOCS_CTE + """
SELECT src_file, byte_offset, CAST(generate_subscripts(t, 1) AS INT) AS token_no, unnest(t) AS token FROM toks
"""

INVERTED_INDEX_SQL = DOCS_CTE + """
SELECT word, string_agg(doc_id, ',' ORDER BY doc_id) AS postings FROM occ GROUP BY word
"""

TERM_POSTINGS_SQL = DOCS_CTE + "SELECT word, doc_id, tf FROM tp"

POSITIONAL_INDEX_SQL = DOCS_CTE + "SELECT word, doc_id, src_file, byte_offset, position FROM occ"

DOCUMENT_FREQUENCY_SQL = DOCS_CTE + """
SELECT word, count(*) AS docs, CAST(sum(tf) AS BIGINT) AS occurrences FROM tp GROUP BY word
"""

TF_IDF_SQL = DOCS_CTE + """
, d AS (SELECT count(DISTINCT doc_id) AS n FROM docs),
df AS (SELECT word, count(*) AS df FROM tp GROUP BY word)
SELECT tp.doc_id, tp.word, tp.tf, df.df, tp.tf * ln(d.n / df.df) AS tf_idf
FROM tp JOIN df USING (word), d
"""

DOC_LENGTHS_SQL = DOCS_CTE + """
, per AS (SELECT doc_id, count(*) AS lines, CAST(sum(len(words)) AS BIGINT) AS words FROM docs GROUP BY doc_id),
dw AS (SELECT doc_id, count(*) AS distinct_words FROM tp GROUP BY doc_id)
SELECT per.doc_id, lines, words, coalesce(distinct_words, 0) AS distinct_words
FROM per LEFT JOIN dw USING (doc_id)
"""

ALL_WORDS_SEARCH_SQL = DOCS_CTE + """
, q AS (SELECT word FROM tp GROUP BY word ORDER BY sum(tf) DESC, word LIMIT 3)
SELECT doc_id, CAST(sum(tf) AS BIGINT) AS matches
FROM tp JOIN q USING (word) GROUP BY doc_id HAVING count(*) = (SELECT count(*) FROM q)
"""

KEYED_DOC_QUALITY_REPORT_SQL = DOCS_CTE + """
, flags AS (
  SELECT src_file, byte_offset, line, t,
         length(line) > 0 AND len(t) = 0 AS only_spaces,
         CASE WHEN len(t) > 0 THEN row_number() OVER (PARTITION BY len(t) > 0, t[1] ORDER BY src_file, byte_offset) END AS nth
  FROM toks)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE length(line) = 0) AS empty,
       count(*) FILTER (WHERE only_spaces) AS only_spaces,
       count(*) FILTER (WHERE starts_with(line, ' ') AND NOT only_spaces) AS empty_id,
       count(*) FILTER (WHERE len(t) = 1 AND t[1] <> '') AS no_words,
       count(*) FILTER (WHERE nth > 1) AS repeated_ids
FROM flags GROUP BY src_file
"""

LATEST_DOCUMENTS_SQL = DOCS_CTE + """
SELECT doc_id, src_file, byte_offset, landed_at, words FROM docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at DESC, src_file DESC, byte_offset DESC) = 1
"""

INVERTED_INDEX_MERGE_SQL = DOCS_CTE + """
SELECT word, doc_id, count(*) AS tf, count(DISTINCT src_file) AS files FROM occ GROUP BY 1, 2
"""
