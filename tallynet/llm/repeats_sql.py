"""DuckDB reference query for repeated passage removal."""

REMOVE_REPEATS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row, doc_id, unnest(list_prepend(NULL, words)) AS word, unnest(range(len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words WHERE place > 0
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), recurring AS (
    SELECT row, place, true AS recurs FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1
), marked AS (
    SELECT *, count(recurs) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN recurring USING (row, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM marked GROUP BY row, doc_id
"""
