"""Common table expressions shared by the jobs' DuckDB queries. DuckDB lists are 1-indexed."""

from collections.abc import Sequence

from tallynet.plans.inputs import PLAYERS

IS_COMPLETE = "coalesce(len(features) = 8 AND list_count(features) = 8 AND target IS NOT NULL, false)"

SEARCHES_CTE = f"""
searches AS (SELECT *, list_append(features, target) AS codes FROM observations WHERE {IS_COMPLETE})"""

# Observations with eight non-null features, labelled or not. ``context`` holds the codes of the target's parents.
CONTEXTS_CTE = """
contexts AS (
    SELECT observations.*, [features[parent + 1] FOR parent IN parents] AS context
    FROM observations JOIN live_model ON node_idx = 8
    WHERE len(features) = 8 AND list_count(features) = 8
),
labelled AS (SELECT * FROM contexts WHERE target IS NOT NULL)"""

CURRENT_CLICKS_CTE = """
clicks AS (
    SELECT * FROM partner_clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY revision DESC) = 1
)"""

VALID_REQUESTS_CTE = """
requests AS (
    SELECT test_id, x, list_sort(list_distinct(set1)) AS s1, list_sort(list_distinct(set2)) AS s2
    FROM test_requests
    WHERE x BETWEEN 0 AND 8 AND len(set1) = list_count(set1) AND len(set2) = list_count(set2)
      AND list_has_all([0, 1, 2, 3, 4, 5, 6, 7, 8], set2) AND list_has_all(set2, set1)
      AND NOT list_contains(set2, x)
)"""

CHI = "sum(pow(actual - expected + 1e-4, 2) / (expected + 1e-4))"


def score(domain_size: str) -> str:
    """Build the SQL expression that aggregates contingency cells into a normalised chi-square score."""
    divisor = f"least(greatest(1, {domain_size} - 1), sum(actual) - 1)"
    return f"CASE WHEN sum(actual) >= 2 THEN sqrt({CHI} / {divisor}) END"


def percent_sql(part: str, total: str) -> str:
    return f"round(100 * (({part})::DOUBLE / ({total})::DOUBLE))::INT"


def text(codes: str, separator: str = ",") -> str:
    return f"coalesce(array_to_string({codes}, '{separator}'), '')"


def parse_number_sql(column: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_date_sql(column: str) -> str:
    date_str = f"{column}::VARCHAR"
    return f"CASE WHEN regexp_full_match({date_str}, '[0-9]{{8}}') THEN try_strptime({date_str}, '%Y%m%d')::DATE END"


def factors(table: str = "searches", part: str = "0") -> str:
    """Build the ``factors`` and ``joint`` CTEs for the production model, partitioned by ``part``.

    ``factors`` has one conditional probability per assignment and node; ``joint`` has their product per assignment.
    """
    return f"""
factors AS (
    SELECT *, sum(n) OVER (PARTITION BY part, node_idx, parent_values, code)
              / sum(n) OVER (PARTITION BY part, node_idx, parent_values) AS factor
    FROM (
        SELECT part, codes, n, node_idx::INT AS node_idx,
               [codes[parent + 1] FOR parent IN parents] AS parent_values, codes[node_idx + 1] AS code
        FROM (SELECT {part} AS part, codes, count(*) AS n FROM {table} GROUP BY ALL), live_model
    )
),
joint AS (SELECT part, codes, n, product(factor) AS probability FROM factors GROUP BY ALL)"""


def player_cells_cte(columns: Sequence[str]) -> str:
    """Build the ``cells`` CTE, which unpivots the player ``columns`` and parses each value as a number and a category."""
    return f"""
cells AS (
    SELECT *, {parse_number_sql("cell")} AS value, coalesce(nullif(cell, ''), 'NA') AS category,
           column_name IN {PLAYERS.features.categories} AS is_category
    FROM (
        SELECT row_id, season, unnest(range({len(columns)})) AS slot,
               unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS cell
        FROM player_stats
    )
)"""


def encoding_ctes(fit_predicate: str = "true") -> str:
    """Build the CTEs that fit and apply an encoder.

    ``splits`` and ``categories`` are fitted on the ``cells`` matching ``fit_predicate``; ``coded_cells`` encodes all cells.
    """
    return f"""
splits AS (
    SELECT column_name,
           list_sort(list_distinct([sorted[greatest(1, (k * len(sorted) + 9) // 10)] FOR k IN range(11)])) AS cuts
    FROM (
        SELECT column_name, list(value ORDER BY value) AS sorted
        FROM cells WHERE {fit_predicate} AND NOT is_category AND value IS NOT NULL GROUP BY ALL
    )
),
categories AS (
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS place
    FROM cells WHERE {fit_predicate} AND is_category GROUP BY column_name, category
),
coded_cells AS (
    SELECT *, CASE WHEN is_category THEN coalesce(place, -1)
                   WHEN value IS NULL OR cuts IS NULL THEN -1
                   WHEN len(cuts) = 2 THEN (value > cuts[1])::INT
                   ELSE len([cut FOR cut IN cuts[2:-2] IF cut <= value]) END::INT AS code
    FROM cells LEFT JOIN splits USING (column_name) LEFT JOIN categories USING (column_name, category)
)"""


def encoded_players_cte(fit_predicate: str = "true") -> str:
    """Build the ``coded`` CTE: the encoded ``features`` and nullable ``target`` of every player row."""
    return f"""{player_cells_cte(PLAYERS.features.columns)}, {encoding_ctes(fit_predicate)},
coded AS (
    SELECT row_id, season, features, try_cast(trunc({parse_number_sql("mins")}) AS INT) AS target
    FROM (SELECT row_id, list(code ORDER BY slot) AS features FROM coded_cells GROUP BY ALL)
    JOIN player_stats USING (row_id)
)"""
