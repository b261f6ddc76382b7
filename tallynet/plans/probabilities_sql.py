"""DuckDB reference queries for the jobs in :mod:`tallynet.plans.probabilities`."""

from tallynet.plans.inputs import TRAINING_PERIOD
from tallynet.plans.inputs_sql import SEARCHES_CTE, factors, text

_VALID_PROBABILITIES_CTE = """
usable AS (
    SELECT * FROM stored_probabilities
    WHERE len(features) = 9 AND list_count(features) = 9 AND probability BETWEEN 0 AND 1
)"""

NETWORK_PROBABILITIES = f"""
WITH {SEARCHES_CTE}, {factors()}
SELECT {text("codes")} AS assignment, probability FROM joint
"""

EMPIRICAL_PROBABILITIES = f"""
WITH {SEARCHES_CTE}
SELECT {text("codes")} AS assignment, count(*) AS n, count(*) / (SELECT count(*) FROM searches) AS probability
FROM searches GROUP BY codes
"""

CPT_ENTRIES = f"""
WITH {SEARCHES_CTE}, {factors()}
SELECT node_idx, {text("parent_values")} AS parent_values, code, sum(n)::BIGINT AS n, factor AS probability
FROM factors GROUP BY ALL
"""

STORED_ODDS = f"""
WITH {_VALID_PROBABILITIES_CTE},
summed AS (
    SELECT run_id, dt, dest, features[2:8] AS given, features[9] AS target, sum(probability) AS p
    FROM usable GROUP BY ALL
)
SELECT run_id, dt, dest, {text("list_append(given, target)")} AS assignment, p AS probability,
       CASE WHEN rivals > 0 THEN p / rivals WHEN rivals = 0 AND p = 0 THEN 'nan'::DOUBLE ELSE 'inf'::DOUBLE END AS odds
FROM (
    SELECT own.*, sum(other.p) FILTER (other.target != own.target) AS rivals
    FROM summed own JOIN summed other USING (run_id, dt, dest, given) GROUP BY ALL
)
"""

ORIGIN_DEVICE_MARGINALS = f"""
WITH {_VALID_PROBABILITIES_CTE}
SELECT run_id, features[2] AS origin, features[5] AS device, features[9] AS target,
       sum(probability) AS probability, count(*) AS source_rows
FROM usable GROUP BY ALL
"""

POOLED_AND_EXACT_ODDS = f"""
WITH {SEARCHES_CTE},
shares AS (
    SELECT codes, count(*) / (SELECT count(*) FROM searches) AS p,
           row_number() OVER (ORDER BY count(*) DESC, codes) <= 10000 AS pooled
    FROM searches GROUP BY codes
)
SELECT {text("own.codes")} AS assignment, own.p AS probability,
       coalesce(own.p / sum(other.p) FILTER (other.pooled), 'inf'::DOUBLE) AS capped_odds,
       coalesce(own.p / sum(other.p), 'inf'::DOUBLE) AS exact_odds
FROM shares own LEFT JOIN shares other ON own.codes[1:8] = other.codes[1:8] AND own.codes[9] != other.codes[9]
GROUP BY own.codes, own.p
"""

PROBABILITIES_UNDER_TRAINING_TABLES = f"""
WITH {SEARCHES_CTE}, training AS (SELECT * FROM searches WHERE dt = '{TRAINING_PERIOD}'), {factors("training")}
SELECT dt, {text("codes")} AS assignment, n, product(coalesce(factor, 0)) AS probability
FROM (
    SELECT dt, codes, n, node_idx, [codes[v + 1] FOR v IN parents] AS parent_values, codes[node_idx + 1] AS code
    FROM (SELECT dt, codes, count(*) AS n FROM searches GROUP BY ALL), live_model
)
LEFT JOIN (SELECT DISTINCT node_idx, parent_values, code, factor FROM factors) USING (node_idx, parent_values, code)
GROUP BY dt, codes, n
"""
