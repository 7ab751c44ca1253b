"""DuckDB reference implementations of the queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH contents AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
           first_value(source) OVER (PARTITION BY coalesce(text, '') ORDER BY source NULLS FIRST) AS source
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), spread AS (
    SELECT trimmed, trimmed != '' AND count(*) >= 10 AS goes
    FROM (SELECT DISTINCT trimmed, source FROM lines) GROUP BY trimmed
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
       count(*) AS n_lines, count(*) FILTER (goes) AS n_removed
FROM lines JOIN spread USING (trimmed)
GROUP BY doc_id
"""
