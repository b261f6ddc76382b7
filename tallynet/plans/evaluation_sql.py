"""DuckDB queries that reproduce the results of :mod:`tallynet.plans.evaluation`."""

from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tallynet.plans.inputs_sql import CONTEXTS_CTE, SEARCHES_CTE, factors

PERIOD_DIVERGENCES = f"""
WITH {SEARCHES_CTE}, {factors(part="dt")}
SELECT part AS dt, count(*) AS assignments, sum(probability) AS model_mass,
       sum(e * ln(e / probability)) AS kl_divergence,
       (sum(abs(e - probability)) + 1 - sum(probability)) / 2 AS total_variation
FROM (SELECT *, n / sum(n) OVER (PARTITION BY part) AS e FROM joint) GROUP BY part
"""

CONFUSION_COUNTS = f"""
WITH {SEARCHES_CTE}, training AS (SELECT * FROM searches WHERE dt = '{TRAINING_PERIOD}'), {factors("training", "dest")},
leaders AS (
    SELECT * FROM (SELECT part, codes[2:8] AS given, codes[9] AS class, sum(probability) AS p FROM joint GROUP BY ALL)
    QUALIFY p >= max(p) OVER (PARTITION BY part, given) * (1 - 1e-9)
)
SELECT dest, target, predicted, count(*) AS n
FROM searches
LEFT JOIN (SELECT part, given, min(class) AS predicted FROM leaders GROUP BY ALL) ON part = dest AND given = codes[2:8]
WHERE dt = '{HOLDOUT_PERIOD}' GROUP BY ALL
"""

_FORECAST_CTES = f"""{CONTEXTS_CTE},
training AS (SELECT context, target AS class FROM labelled WHERE dt = '{TRAINING_PERIOD}'),
priors AS (SELECT class, count(*) / (SELECT count(*) FROM training) AS overall FROM training GROUP BY class),
forecasts AS (
    SELECT dt, dest, class, target = class AS hit, coalesce(m, 0) AS m, t, overall
    FROM (SELECT * FROM labelled, priors WHERE dt > '{TRAINING_PERIOD}')
    LEFT JOIN (SELECT context, count(*) AS t FROM training GROUP BY ALL) USING (context)
    LEFT JOIN (SELECT context, class, count(*) AS m FROM training GROUP BY ALL) USING (context, class)
)"""

CALIBRATION_BINS = f"""
WITH {_FORECAST_CTES}
SELECT dt, class AS target, least(9, 10 * m // t)::INT AS bin, count(*) AS n,
       avg(m / t) AS mean_forecast, avg(hit::INT) AS observed_rate
FROM forecasts WHERE t IS NOT NULL GROUP BY ALL
"""

# AUC via the Mann-Whitney U statistic: the sum of the positives' mid-ranks minus its minimum possible value.
AREAS_UNDER_CURVE = f"""
WITH {_FORECAST_CTES}
SELECT dt, dest, class AS target, count(*) FILTER (hit) AS positives, count(*) FILTER (NOT hit) AS negatives,
       (sum(mid_rank) FILTER (hit) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, coalesce(m / t, overall) AS forecast,
           rank() OVER (PARTITION BY dt, dest, class ORDER BY forecast)
           + (count(*) OVER (PARTITION BY dt, dest, class, forecast) - 1) / 2 AS mid_rank
    FROM forecasts
)
GROUP BY dt, dest, class
"""

DAILY_BACKTESTS = f"""
WITH {CONTEXTS_CTE},
daily AS (
    SELECT event_time::DATE AS test_day, context, target, count(*) AS n
    FROM labelled WHERE event_time IS NOT NULL GROUP BY ALL
),
training AS (
    SELECT days.test_day, context, target, sum(n) AS n
    FROM (SELECT DISTINCT test_day FROM daily) days JOIN daily ON days.test_day - daily.test_day BETWEEN 1 AND 14
    GROUP BY GROUPING SETS ((days.test_day, context, target), (days.test_day, target))
),
peer_groups AS (
    SELECT test_day, context,
           struct_pack(t := sum(n), best := first(target ORDER BY n DESC, target), votes := map(list(target), list(n)))
               AS peers
    FROM training GROUP BY test_day, context
),
judged AS (
    SELECT daily.*, whole.peers.t AS train_rows, coalesce(alike.peers, whole.peers) AS peers
    FROM daily
    JOIN peer_groups whole ON whole.test_day = daily.test_day AND whole.context IS NULL
    LEFT JOIN peer_groups alike ON alike.test_day = daily.test_day AND alike.context = daily.context
)
SELECT test_day, train_rows::BIGINT AS train_rows, sum(n)::BIGINT AS test_rows,
       sum(if(target = peers.best, n, 0)) / sum(n) AS accuracy,
       sum(-n * ln((coalesce(peers.votes[target], 0) + 1) / (peers.t + (SELECT count(DISTINCT target) FROM labelled))))
           / sum(n) AS log_loss
FROM judged GROUP BY test_day, train_rows
"""

HELD_OUT_LIKELIHOODS = f"""
WITH {SEARCHES_CTE},
pruned AS (
    SELECT threshold, node_idx, list_filter(parents, lambda parent, slot: scores[slot] >= threshold) AS kept
    FROM (SELECT *, unnest([4.5, 5, 6, 10, 20]::DOUBLE[]) AS threshold FROM live_model)
),
cells AS (
    SELECT threshold, node_idx, dt, [codes[v + 1] FOR v IN kept] AS given, codes[node_idx + 1] AS code, count(*) AS n
    FROM searches, pruned GROUP BY ALL
),
folds AS (
    SELECT held.*, sum(if(other.dt != held.dt AND other.code = held.code, other.n, 0)) AS m,
           sum(if(other.dt != held.dt, other.n, 0)) AS t
    FROM cells held JOIN cells other USING (threshold, node_idx, given) GROUP BY ALL
)
SELECT threshold, dt, edges, (sum(n) // 9)::BIGINT AS test_rows,
       sum(n * ln((m + 1) / (t + c))) / test_rows AS mean_log_likelihood
FROM folds
JOIN (SELECT node_idx, count(DISTINCT code) AS c FROM cells GROUP BY ALL) USING (node_idx)
JOIN (SELECT threshold, sum(len(kept))::INT AS edges FROM pruned GROUP BY ALL) USING (threshold)
GROUP BY threshold, dt, edges
"""

ARCHIVE_LIKELIHOODS = f"""
WITH {SEARCHES_CTE},
assignments AS (SELECT codes, count(*) AS n FROM searches GROUP BY ALL),
nodes AS (
    SELECT * FROM (SELECT DISTINCT model_id, node_idx, parents FROM model_nodes)
    QUALIFY list_sort(list(node_idx) OVER (PARTITION BY model_id)) = range(9)
),
families AS (SELECT DISTINCT node_idx, parents FROM nodes),
sizes AS (
    SELECT variable, count(DISTINCT codes[variable + 1]) AS c
    FROM assignments, range(9) variables(variable) GROUP BY ALL
),
costs AS (
    SELECT node_idx, parents, product(if(variable = node_idx, c - 1, c)) AS free
    FROM families JOIN sizes ON variable = node_idx OR list_contains(parents, variable) GROUP BY ALL
),
cells AS (
    SELECT node_idx, parents, [codes[v + 1] FOR v IN parents] AS given, codes[node_idx + 1] AS code, sum(n) AS n
    FROM assignments, families GROUP BY ALL
),
fits AS (
    SELECT node_idx, parents, sum(n * ln(n / total)) AS fit
    FROM (SELECT *, sum(n) OVER (PARTITION BY node_idx, parents, given) AS total FROM cells) GROUP BY ALL
)
SELECT model_id, sum(fit) AS log_likelihood, sum(free)::BIGINT AS parameters,
       sum(fit) - sum(free) * ln((SELECT count(*) FROM searches)) / 2 AS bic
FROM nodes JOIN fits USING (node_idx, parents) JOIN costs USING (node_idx, parents) GROUP BY model_id
"""

PERIOD_DISTANCES = f"""
WITH {SEARCHES_CTE},
steps AS (SELECT dt AS later, lag(dt) OVER (ORDER BY dt) AS earlier FROM searches GROUP BY dt),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY dt, node_idx, conditional, given) AS total, n / total AS share
    FROM (
        SELECT dt, node_idx, conditional, [codes[v + 1] FOR v IN parents IF conditional] AS given,
               codes[node_idx + 1] AS code, count(*) AS n
        FROM searches, (SELECT *, unnest([true, false]) AS conditional FROM live_model) GROUP BY ALL
    )
),
distances AS (
    SELECT later, earlier, node_idx, conditional, given, sum(abs(gap)) / 2 AS distance, max(later_total) AS weight
    FROM (
        SELECT later, earlier, node_idx, conditional, given, code, sum(if(dt = later, share, -share)) AS gap,
               max(total) FILTER (dt = later) AS later_total, bool_or(dt = earlier) AS seen_before
        FROM shares JOIN steps ON dt IN (earlier, later) GROUP BY ALL
    )
    GROUP BY later, earlier, node_idx, conditional, given HAVING bool_or(seen_before)
)
SELECT later AS dt, earlier AS previous_dt, node_idx::INT AS node_idx,
       max(distance) FILTER (NOT conditional) AS marginal_drift,
       sum(weight * distance) FILTER (conditional) / sum(weight) FILTER (conditional) AS conditional_drift
FROM distances GROUP BY later, earlier, node_idx
"""
