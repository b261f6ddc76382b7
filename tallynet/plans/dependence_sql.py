"""DuckDB queries that reproduce the results of :mod:`tallynet.plans.dependence`."""

from tallynet.plans.inputs_sql import (
    CHI,
    SEARCHES_CTE,
    VALID_REQUESTS_CTE,
    encoded_players_cte,
    percent_sql,
    score,
    text,
)


def observed_cells(table: str = "searches", part: str = "0") -> str:
    """Build the ``observed`` CTE: contingency cells and ``domain_size`` per request, partitioned by ``part``."""
    return f"""
assignments AS (SELECT {part} AS part, codes, count(*) AS n FROM {table} GROUP BY ALL),
domains AS (
    SELECT part, variable, list(DISTINCT code) AS domain
    FROM (SELECT part, unnest(range(len(codes))) AS variable, unnest(codes) AS code FROM assignments) GROUP BY ALL
),
sizes AS (
    SELECT part, test_id, product(len(domain)) AS domain_size
    FROM requests JOIN domains ON variable = x OR list_contains(s2, variable) GROUP BY ALL
),
observed AS (
    SELECT *, sum(n) OVER (PARTITION BY part, test_id, base) AS n_base,
           sum(n) OVER (PARTITION BY part, test_id, base, code) AS n_base_code,
           sum(n) OVER (PARTITION BY part, test_id, context) AS n_context,
           {percent_sql("n_base_code", "n_base")} AS expected, {percent_sql("n", "n_context")} AS actual,
           list_append(context, code) AS combination
    FROM (
        SELECT part, test_id, [codes[v + 1] FOR v IN s1] AS base, [codes[v + 1] FOR v IN s2] AS context,
               codes[x + 1] AS code, sum(n) AS n
        FROM assignments, requests GROUP BY ALL
    )
    JOIN sizes USING (part, test_id)
)"""


SCORE = score("any_value(domain_size)")

EDGE_REQUESTS_CTE = """
requests AS (
    SELECT 9 * src + node_idx AS test_id, src, node_idx AS x, [v FOR v IN parents IF v != src] AS s1, parents AS s2
    FROM (SELECT *, unnest(parents) AS src FROM live_model)
)"""

_REQUEST_CTES = f"{SEARCHES_CTE}, {VALID_REQUESTS_CTE}, {observed_cells()}"

_UNSEEN_CTES = """
space(test_id, members, combination) AS (
    SELECT test_id, list_append(s2, x), []::INT[] FROM requests
    UNION ALL
    SELECT test_id, members, list_append(combination, unnest(domain))
    FROM space JOIN domains ON variable = members[len(combination) + 1]
),
unseen AS (
    SELECT test_id, combination, expected
    FROM (
        SELECT test_id, combination, [combination[list_position(s2, v)] FOR v IN s1] AS base, combination[-1] AS code
        FROM space JOIN requests USING (test_id) ANTI JOIN observed USING (test_id, combination)
        WHERE len(combination) = len(members)
    )
    LEFT JOIN (SELECT DISTINCT test_id, base, code, expected FROM observed) USING (test_id, base, code)
),
completed AS (
    SELECT test_id, combination, expected, actual, true AS seen FROM observed
    UNION ALL SELECT test_id, combination, expected, 0, false FROM unseen WHERE expected IS NOT NULL
)"""

REQUEST_SCORES = f"""
WITH {_REQUEST_CTES}
SELECT test_id, test_id IN (SELECT test_id FROM requests) AS valid, cells, actual_sum, chi, size AS domain_size, score
FROM test_requests
LEFT JOIN (
    SELECT test_id, count(*) AS cells, sum(actual)::BIGINT AS actual_sum, {CHI} AS chi,
           any_value(domain_size) AS size, {SCORE} AS score
    FROM observed GROUP BY test_id
) USING (test_id)
"""

LABELLED_CELLS = f"""
WITH {_REQUEST_CTES}
SELECT test_id, x, if(s1 = [], 'E', {text("s1", "-")}) AS set1_label, if(s2 = [], 'E', {text("s2", "-")}) AS set2_label,
       {text("combination")} AS cell, expected, actual
FROM observed JOIN requests USING (test_id)
"""

ALL_COMBINATIONS = f"""
WITH RECURSIVE {_REQUEST_CTES}, {_UNSEEN_CTES}
SELECT test_id, {text("combination")} AS cell FROM space WHERE len(combination) = len(members)
"""

UNSEEN_COMBINATIONS = f"""
WITH RECURSIVE {_REQUEST_CTES}, {_UNSEEN_CTES}
SELECT test_id, {text("combination")} AS cell, expected IS NOT NULL AS viable FROM unseen
"""

COMPLETED_CELLS = f"""
WITH RECURSIVE {_REQUEST_CTES}, {_UNSEEN_CTES}
SELECT test_id, {text("combination")} AS cell, expected, actual, seen AS observed FROM completed
"""

SCORES_WITH_ZERO_CELLS = f"""
WITH RECURSIVE {_REQUEST_CTES}, {_UNSEEN_CTES}
SELECT test_id, count(*) FILTER (seen) AS observed_cells, count(*) FILTER (NOT seen) AS zero_cells,
       {CHI} AS chi, {SCORE} AS score
FROM completed JOIN sizes USING (test_id) GROUP BY test_id
"""

SCORES_WITHOUT_OUTLIERS = f"""
WITH {_REQUEST_CTES}
SELECT test_id, dropped, count(*) AS remaining, {CHI} AS chi, {SCORE} AS score
FROM (
    SELECT *, count(*) OVER (PARTITION BY test_id) // 20 AS dropped FROM observed
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY abs(expected - actual) DESC, combination) > dropped
)
GROUP BY test_id, dropped
"""

_COUNTED_CTE = """
counted AS (
    SELECT test_id, domain_size, combination, n::BIGINT AS actual,
           ((2 * n_context * n_base_code + n_base) // (2 * n_base))::BIGINT AS expected
    FROM observed
)"""

CELL_COUNTS = f"""
WITH {_REQUEST_CTES}, {_COUNTED_CTE}
SELECT test_id, {text("combination")} AS cell, expected, actual, {CHI} AS chi FROM counted GROUP BY ALL
"""

CHI_SQUARE_OF_COUNTS = f"""
WITH {_REQUEST_CTES}, {_COUNTED_CTE}
SELECT test_id, {CHI} AS chi, domain_size AS dof FROM counted GROUP BY ALL
"""

PAIR_SCORES = f"""
WITH {encoded_players_cte()},
players AS (SELECT list_append(features, target) AS codes FROM coded WHERE target IS NOT NULL),
requests AS (
    SELECT 29 * src + x AS test_id, src, x, []::INT[] AS s1, [src] AS s2
    FROM (SELECT x, unnest(range(x)) AS src FROM range(29) variables(x))
), {observed_cells("players")}
SELECT src::INT AS src, x::INT AS dst, count(*) AS cells, {SCORE} AS score,
       sum(n / n_base * ln(n * n_base / (n_context * n_base_code))) AS mutual_information
FROM observed JOIN requests USING (test_id) GROUP BY src, x
"""

NOISE_SCORES = f"""
WITH {SEARCHES_CTE},
requests AS (SELECT x AS test_id, x, range(1, x) AS s1, range(x) AS s2 FROM range(1, 9) variables(x)),
{observed_cells(part="[dt, dest]")}
SELECT part[1] AS dt, part[2] AS dest, test_id::INT AS x, sum(n)::BIGINT AS row_count, {SCORE} AS score,
       coalesce(score >= 4.5, false) AS spurious
FROM observed GROUP BY part, test_id
"""

PERIOD_EDGE_SCORES = f"""
WITH {SEARCHES_CTE}, {EDGE_REQUESTS_CTE}, {observed_cells(part="dt")}
SELECT part AS dt, src, x::INT AS dst, {SCORE} AS score, coalesce(score < 4.5, true) AS weak
FROM observed JOIN requests USING (test_id) GROUP BY part, src, x
"""
