"""DuckDB reference query for exact substring deduplication, based on counting every 200-byte substring."""

REMOVE_REPEATED_BYTES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, encode(coalesce(text, '')) AS data FROM documents
), strings AS (
    SELECT row, unnest(range(octet_length(data) - 199)) AS start,
        unnest([md5_number(data[place + 1:place + 200]) FOR place IN range(octet_length(data) - 199)]) AS string
    FROM texts
), repeated AS (
    SELECT row, start FROM strings QUALIFY count(*) OVER (PARTITION BY string) > 1
    UNION ALL SELECT row, octet_length(data) FROM texts
), gaps AS (
    SELECT row, coalesce(lag(start + 200) OVER (PARTITION BY row ORDER BY start), 0) AS low, start AS high,
        start = max(start) OVER (PARTITION BY row) AS is_last
    FROM repeated QUALIFY low = 0 OR low < high OR is_last
)
SELECT doc_id, max(high) AS n_bytes, (max(high) - sum(high - low))::BIGINT AS n_removed, count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(hex(data[low + 1:high]), '' ORDER BY high))) AS kept_sha256
FROM gaps JOIN texts USING (row) GROUP BY row, doc_id
"""
