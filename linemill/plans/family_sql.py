"""Reference SQL (DuckDB dialect) stating what the fixed-length family jobs return.

Each constant is one statement over the view ``family_edges``.  The unbounded walks
(ancestors, root distance, cycles, components) are checked against a plain
breadth-first search in the tests instead.
"""

EDGES_CTE = r"""
WITH toks AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM family_edges),
edges AS (SELECT src_file, byte_offset, t[1] AS child, t[2] AS parent FROM toks WHERE len(t) >= 2),
de AS (SELECT DISTINCT child, parent FROM edges),
sib AS (
  SELECT x.child AS a, y.child AS b, count(*) AS shared
  FROM de x JOIN de y ON x.parent = y.parent AND x.child < y.child GROUP BY 1, 2)
"""

PARSE_EDGES_SQL = EDGES_CTE + "SELECT src_file, byte_offset, child, parent FROM edges"

GRANDPARENTS_SQL = EDGES_CTE + """
SELECT a.child AS grandchild, b.parent AS grandparent FROM edges a JOIN edges b ON a.parent = b.child
"""

DISTINCT_GRANDPARENTS_SQL = EDGES_CTE + """
SELECT a.child AS grandchild, b.parent AS grandparent, count(*) AS paths, count(DISTINCT a.parent) AS via
FROM edges a JOIN edges b ON a.parent = b.child GROUP BY 1, 2
"""

GREAT_GRANDPARENTS_SQL = EDGES_CTE + """
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM edges a JOIN edges b ON a.parent = b.child JOIN edges c ON b.parent = c.child
"""

SIBLINGS_SQL = EDGES_CTE + "SELECT a, b, shared FROM sib"

COUSINS_SQL = EDGES_CTE + """
, sib2 AS (SELECT a AS p, b AS q FROM sib UNION ALL SELECT b, a FROM sib)
SELECT x.child AS a, y.child AS b, count(DISTINCT (s.p, s.q)) AS links
FROM de x JOIN sib2 s ON x.parent = s.p JOIN de y ON y.parent = s.q
WHERE x.child < y.child AND NOT EXISTS (SELECT 1 FROM sib WHERE sib.a = x.child AND sib.b = y.child)
GROUP BY 1, 2
"""

NODE_DEGREES_SQL = EDGES_CTE + """
, names AS (SELECT child AS name FROM edges UNION SELECT parent FROM edges)
SELECT name,
       (SELECT count(*) FROM edges WHERE parent = name) AS child_lines,
       (SELECT count(DISTINCT child) FROM edges WHERE parent = name) AS children,
       (SELECT count(*) FROM edges WHERE child = name) AS parent_lines,
       (SELECT count(DISTINCT parent) FROM edges WHERE child = name) AS parents
FROM names
"""

EDGE_QUALITY_REPORT_SQL = EDGES_CTE + """
, flagged AS (
  SELECT src_file, byte_offset, t, len(t) >= 2 AS ok,
         CASE WHEN len(t) >= 2 THEN row_number() OVER (
           PARTITION BY len(t) >= 2, t[1], t[2] ORDER BY src_file, byte_offset) END AS nth
  FROM toks)
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE len(t) > 2) AS extra_fields,
       count(*) FILTER (WHERE ok AND (t[1] = '' OR t[2] = '')) AS empty_name,
       count(*) FILTER (WHERE ok AND t[1] = t[2]) AS self_loops,
       count(*) FILTER (WHERE nth > 1) AS repeated
FROM flagged GROUP BY src_file
"""
