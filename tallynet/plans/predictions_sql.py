"""DuckDB statements of the results of :mod:`tallynet.plans.predictions`.

Where the jobs eliminate variables one by one, these statements list every possible assignment.
"""

from tallynet.plans.inputs import TRAINING_PERIOD
from tallynet.plans.inputs_sql import CONTEXTS_CTE, SEARCHES_CTE, factors

_POSSIBLE_ASSIGNMENTS_CTE = f"""{SEARCHES_CTE}, {factors()},
entries AS (SELECT DISTINCT node_idx, parent_values, code, factor FROM factors),
prefixes(codes, p) AS (
    SELECT []::INT[], 1::DOUBLE
    UNION ALL
    SELECT list_append(codes, code), p * factor
    FROM (
        SELECT codes, p, node_idx, [codes[parent + 1] FOR parent IN parents] AS parent_values
        FROM prefixes JOIN live_model ON node_idx = len(codes)
    )
    JOIN entries USING (node_idx, parent_values)
),
possible AS (SELECT * FROM prefixes WHERE len(codes) = 9),
targets AS (SELECT DISTINCT target FROM searches)"""

_COMPLETIONS_CTE = """
completions AS (
    SELECT [if(unknown[v], NULL, codes[v]) FOR v IN range(1, 10)] AS evidence, codes, p
    FROM possible, (SELECT DISTINCT [code IS NULL FOR code IN evidence] AS unknown FROM asked)
)"""

MAJORITY_PREDICTIONS = f"""
WITH {CONTEXTS_CTE},
votes AS (
    SELECT obs_id, fallback, peers.target, sum(n) AS hits
    FROM (
        SELECT DISTINCT obs_id, context, context NOT IN (SELECT context FROM labelled) AS fallback
        FROM contexts WHERE target IS NULL
    ) asked
    JOIN (SELECT context, target, count(*) AS n FROM labelled GROUP BY ALL) peers
      ON fallback OR peers.context = asked.context
    GROUP BY ALL
)
SELECT obs_id, first(target ORDER BY hits DESC, target) AS predicted, max(hits) / sum(hits) AS probability,
       coalesce(max(hits) / nullif(sum(hits) - max(hits), 0), 'inf'::DOUBLE) AS odds,
       sum(hits)::BIGINT AS support, fallback
FROM votes GROUP BY obs_id, fallback
"""

TARGET_POSTERIORS = f"""
WITH RECURSIVE {_POSSIBLE_ASSIGNMENTS_CTE},
asked AS (
    SELECT DISTINCT obs_id, list_append(features, NULL) AS evidence
    FROM observations WHERE len(features) = 8 AND list_count(features) < 8
), {_COMPLETIONS_CTE}
SELECT obs_id, target, coalesce(weight, 0) / sum(weight) OVER (PARTITION BY obs_id) AS posterior
FROM (SELECT * FROM asked, targets)
LEFT JOIN (SELECT evidence, codes[9] AS target, sum(p) AS weight FROM completions GROUP BY ALL) USING (evidence, target)
"""

BEST_COMPLETIONS = f"""
WITH RECURSIVE {_POSSIBLE_ASSIGNMENTS_CTE},
asked AS (
    SELECT DISTINCT obs_id, list_append(features, target) AS evidence
    FROM observations WHERE len(features) = 8 AND list_count(evidence) < 9
), {_COMPLETIONS_CTE},
best AS (
    SELECT * FROM completions SEMI JOIN asked USING (evidence)
    QUALIFY p >= max(p) OVER (PARTITION BY evidence) * (1 - 1e-9)
)
SELECT obs_id, (9 - list_count(evidence))::INT AS gaps, list(array_to_string(codes, ',')) AS assignments,
       coalesce(max(p), 0) AS probability
FROM asked LEFT JOIN best USING (evidence) GROUP BY ALL
"""

SINGLE_FEATURE_MARGINALS = f"""
WITH RECURSIVE {_POSSIBLE_ASSIGNMENTS_CTE},
rates AS (
    SELECT variable, codes[variable + 1] AS code, targets.target,
           avg((searches.target = targets.target)::INT) AS observed_rate
    FROM searches, range(8) variables(variable), targets GROUP BY ALL
),
sums AS (
    SELECT variable, codes[variable + 1] AS code, codes[9] AS target, sum(p) AS p
    FROM possible, range(8) variables(variable) GROUP BY ALL
)
SELECT variable::INT AS variable, code, target, coalesce(p, 0) AS joint,
       coalesce(p, 0) / sum(p) OVER (PARTITION BY variable, code) AS conditional, observed_rate
FROM rates LEFT JOIN sums USING (variable, code, target)
"""

ANOMALOUS_SEARCHES = f"""
WITH {SEARCHES_CTE}, {factors()}
SELECT DISTINCT obs_id, dt, hotel_id, -ln(probability) AS surprise,
       (surprise - avg(surprise) OVER same_period) / nullif(stddev_pop(surprise) OVER same_period, 0) AS z
FROM searches JOIN joint USING (codes)
WINDOW same_period AS (PARTITION BY dt)
QUALIFY z > 3
"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {SEARCHES_CTE},
cells AS (SELECT obs_id, dt, target, unnest(range(1, 8)) AS variable, unnest(codes[2:8]) AS code FROM searches),
training AS (SELECT variable, code, target AS class FROM cells WHERE dt = '{TRAINING_PERIOD}'),
weights AS (
    SELECT obs_id, target, class, any_value(t) * product((coalesce(m, 0) + 1) / (t + c)) AS weight
    FROM (SELECT DISTINCT * FROM cells WHERE dt > '{TRAINING_PERIOD}')
    JOIN (SELECT variable, class, count(*) AS t FROM training GROUP BY ALL) USING (variable)
    JOIN (SELECT variable, count(DISTINCT code) AS c FROM training GROUP BY ALL) USING (variable)
    LEFT JOIN (SELECT variable, code, class, count(*) AS m FROM training GROUP BY ALL) USING (variable, code, class)
    GROUP BY obs_id, target, class
)
SELECT obs_id, target, min(class) FILTER (leads) AS predicted,
       arg_min(weight, class) FILTER (leads) / sum(weight) AS posterior
FROM (SELECT *, weight >= max(weight) OVER (PARTITION BY obs_id) * (1 - 1e-9) AS leads FROM weights)
GROUP BY obs_id, target
"""
