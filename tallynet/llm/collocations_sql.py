"""DuckDB reference query for the top collocations per language, computed by counting all phrases."""

TOP_COLLOCATIONS_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT row_number() OVER () AS piece, *
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS text FROM texts)
), tokens AS MATERIALIZED (
    SELECT lang, piece, unnest(listed) AS word, unnest(range(len(listed))) AS place
    FROM (SELECT lang, piece, regexp_extract_all(text, '[^\x20\x09]+') AS listed FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM tokens GROUP BY lang
), starts AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM tokens
), frequent AS MATERIALIZED (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM starts, range(1, 6) AS sizes(size) WHERE size <= len(ahead) GROUP BY ALL HAVING f >= 100
), inner_parts AS (
    SELECT lang, words[low:high] AS words, f
    FROM frequent, range(1, 6) AS lows(low), range(1, 6) AS highs(high)
    WHERE low < high AND high <= len(frequent.words) AND high - low + 1 < len(frequent.words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words)))::INT AS cut
    FROM frequent ANTI JOIN inner_parts USING (lang, words, f)
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score, cut
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM weakest QUALIFY rank <= 2000
"""
