"""DuckDB SQL that states what the corpus queries return, where SQL can. The tests compare the two."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normalised ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""

WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
spread AS (SELECT source, bare, count(DISTINCT doc_id) AS pages FROM lines GROUP BY source, bare),
judged AS (
    SELECT lines.*, lines.bare <> '' AND spread.pages >= 5 AND spread.pages / sites.pages > 2e-2 AS goes
    FROM lines
    JOIN spread ON lines.source IS NOT DISTINCT FROM spread.source AND lines.bare = spread.bare
    JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS lines_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
