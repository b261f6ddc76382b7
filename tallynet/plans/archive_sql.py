"""DuckDB reference queries for :mod:`tallynet.plans.archive`."""

from tallynet.plans.inputs_sql import text

_GRAPH_CTES = """
nodes AS (SELECT DISTINCT * FROM model_nodes),
edges AS (SELECT model_id, unnest(parents) AS src, node_idx AS dst, unnest(scores) AS score FROM nodes),
runs AS (SELECT * FROM model_runs SEMI JOIN nodes USING (model_id))"""

PRUNED_MODELS = f"""
WITH {_GRAPH_CTES}
SELECT nodes.model_id, node_idx, node_name, cardinality, src AS parent_idx, score
FROM nodes LEFT JOIN edges ON edges.model_id = nodes.model_id AND dst = node_idx AND score >= 5
"""

NAMED_EDGES = f"""
WITH {_GRAPH_CTES}
SELECT edges.model_id, src, dst, tail.node_name AS src_name, head.node_name AS dst_name, printf('%.2f', score) AS label
FROM edges
JOIN nodes tail ON tail.model_id = edges.model_id AND tail.node_idx = src
JOIN nodes head ON head.model_id = edges.model_id AND head.node_idx = dst
WHERE score >= 5
"""

NEWEST_MODELS = f"""
WITH {_GRAPH_CTES}
SELECT series_id, model_id, dt, saved_at, count(*)::INT AS nodes, sum(len(parents))::INT AS edges
FROM runs JOIN nodes USING (model_id) GROUP BY series_id, model_id, dt, saved_at
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY dt DESC, saved_at DESC, model_id DESC) = 1
"""

NODE_DEGREES = f"""
WITH {_GRAPH_CTES}
SELECT model_id, node_idx, node_name, {text("parents")} AS parents, len(nodes.parents)::INT AS in_degree,
       (SELECT count(*) FROM edges WHERE edges.model_id = nodes.model_id AND src = node_idx)::INT AS out_degree,
       nodes.parents[list_position(scores, list_max(scores))] AS top_parent, list_max(scores) AS top_score,
       (count(*) OVER (PARTITION BY model_id))::INT AS model_size
FROM nodes
"""

FACTOR_SIZES = f"""
WITH {_GRAPH_CTES}
SELECT own.model_id, own.node_idx,
       'P(' || own.node_idx || if(own.parents = [], '', '|') || {text("own.parents")} || ')' AS label,
       product(member.cardinality) AS table_size
FROM nodes own
JOIN nodes member
  ON member.model_id = own.model_id AND list_contains(list_append(own.parents, own.node_idx), member.node_idx)
GROUP BY ALL
"""

EDIT_MATCHES = f"""
WITH {_GRAPH_CTES}
SELECT edit_id, coalesce(edges.score = coalesce(edge_edits.score, edges.score), false) AS matched,
       edges.score AS stored_score
FROM edge_edits LEFT JOIN edges USING (model_id, src, dst)
"""

EDITED_MODELS = f"""
WITH {_GRAPH_CTES},
remaining AS (
    SELECT * FROM edges
    ANTI JOIN edge_edits edits ON edits.model_id = edges.model_id AND edits.src = edges.src AND edits.dst = edges.dst
                              AND coalesce(edits.score, edges.score) = edges.score
)
SELECT nodes.model_id, node_idx, src AS parent_idx, score
FROM nodes LEFT JOIN remaining ON remaining.model_id = nodes.model_id AND dst = node_idx
"""

CONSENSUS_EDGES = f"""
WITH {_GRAPH_CTES}
SELECT series_id, src, dst, count(*)::INT AS with_edge, models, median(score) AS median_score,
       2 * count(*) > models AS consensus
FROM (SELECT *, (count(*) OVER (PARTITION BY series_id))::INT AS models FROM runs) JOIN edges USING (model_id)
GROUP BY series_id, src, dst, models
"""

EDGE_CHANGES = f"""
WITH {_GRAPH_CTES},
steps AS (
    SELECT series_id, model_id AS later,
           lag(model_id) OVER (PARTITION BY series_id ORDER BY dt, saved_at, model_id) AS earlier
    FROM runs QUALIFY earlier IS NOT NULL
)
SELECT series_id, later AS model_id, earlier AS previous_model_id, src, dst,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'rescored' END AS change,
       old_score, new_score
FROM (SELECT steps.*, src, dst, score AS old_score FROM steps JOIN edges ON model_id = earlier)
FULL JOIN (SELECT steps.*, src, dst, score AS new_score FROM steps JOIN edges ON model_id = later)
    USING (series_id, later, earlier, src, dst)
WHERE old_score IS DISTINCT FROM new_score
"""

ANCESTOR_PATHS = f"""
WITH RECURSIVE {_GRAPH_CTES},
paths(model_id, ancestor_idx, node_idx, hops, strength) AS (
    SELECT model_id, src, dst, 1, score FROM edges
    UNION
    SELECT paths.model_id, ancestor_idx, dst, hops + 1, least(strength, score)
    FROM paths JOIN edges ON edges.model_id = paths.model_id AND src = node_idx
)
SELECT model_id, ancestor_idx, node_idx, min(hops) AS hops, max(strength) AS strength FROM paths GROUP BY ALL
"""

BLANKET_MEMBERS = f"""
WITH {_GRAPH_CTES}
SELECT model_id, node_idx, member_idx, arg_min(relation, precedence) AS relation
FROM (
    SELECT model_id, dst AS node_idx, src AS member_idx, 'parent' AS relation, 1 AS precedence FROM edges
    UNION ALL SELECT model_id, src, dst, 'child', 2 FROM edges
    UNION ALL SELECT model_id, own.src, other.src, 'co_parent', 3
              FROM edges own JOIN edges other USING (model_id, dst) WHERE own.src != other.src
)
GROUP BY ALL
"""
