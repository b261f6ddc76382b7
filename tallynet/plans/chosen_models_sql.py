"""DuckDB reference queries for :mod:`tallynet.plans.chosen_models`."""

from tallynet.plans.dependence_sql import SCORE, observed_cells
from tallynet.plans.inputs import PLAYERS, SEARCH_WIDTH
from tallynet.plans.inputs_sql import CHI, SEARCHES_CTE, encoded_players_cte

_PLAYER_CTES = f"""{encoded_players_cte()},
players AS (SELECT list_append(features, target) AS codes FROM coded WHERE target IS NOT NULL)"""


def _absent_edges_sql(input_name: str, input_ctes: str, width: int) -> str:
    return f"""(
WITH {input_ctes},
nodes AS (SELECT DISTINCT model_id, node_idx, parents FROM model_nodes),
newest AS (
    SELECT model_id FROM nodes JOIN model_runs USING (model_id)
    GROUP BY model_id, dt, saved_at HAVING list(node_idx ORDER BY node_idx) = range({width})
    ORDER BY dt DESC, saved_at DESC, model_id DESC LIMIT 1
),
requests AS MATERIALIZED (
    SELECT {width} * node_idx + src AS test_id, model_id, src, node_idx AS x, parents AS s1, parents || [src] AS s2
    FROM (SELECT *, unnest(range(node_idx))::INT AS src FROM nodes JOIN newest USING (model_id))
    WHERE NOT list_contains(parents, src)
), {observed_cells(input_name)}
SELECT '{input_name}' AS input_name, model_id, src, x AS dst, count(*) AS cells, {CHI} AS chi,
       any_value(domain_size) AS domain_size, {SCORE} AS score, coalesce({SCORE} >= 4.5, false) AS missing
FROM observed JOIN requests USING (test_id) GROUP BY model_id, src, x
)"""


ABSENT_EDGE_SCORES = f"""
{_absent_edges_sql("searches", SEARCHES_CTE, SEARCH_WIDTH)}
UNION ALL {_absent_edges_sql("players", _PLAYER_CTES, len(PLAYERS.variables))}
"""
