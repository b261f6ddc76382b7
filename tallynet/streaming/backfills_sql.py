"""DuckDB batch queries that reproduce the final results of :mod:`tallynet.streaming.backfills`."""

from tallynet.plans.dependence_sql import EDGE_REQUESTS_CTE, SCORE, observed_cells
from tallynet.plans.inputs import NEW_SEASON, PLAYERS, TRAINING_PERIOD
from tallynet.plans.inputs_sql import (
    CONTEXTS_CTE,
    CURRENT_CLICKS_CTE,
    IS_COMPLETE,
    SEARCHES_CTE,
    encoding_ctes,
    factors,
    player_cells_cte,
    text,
)

_DISTINCT_SEARCHES_CTE = f"{SEARCHES_CTE}, arrived AS (SELECT DISTINCT * FROM searches)"

PERIOD_EMPIRICAL_PROBABILITIES = f"""
WITH {_DISTINCT_SEARCHES_CTE}
SELECT dt, {text("codes")} AS assignment, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS probability
FROM arrived GROUP BY dt, codes
"""

REGIONAL_CPT_ENTRIES = f"""
WITH {_DISTINCT_SEARCHES_CTE}, {factors("arrived", "dest")}
SELECT part AS dest, node_idx, {text("parent_values")} AS parent_values, code, sum(n)::BIGINT AS n,
       factor AS probability
FROM factors GROUP BY ALL
"""

BOOKING_ODDS = f"""
WITH {CONTEXTS_CTE}
SELECT DISTINCT obs_id, coalesce(t, 0) AS support, m / t AS probability, if(m = t, 'inf'::DOUBLE, m / (t - m)) AS odds
FROM contexts
LEFT JOIN (
    SELECT context, count(*) AS t, count(*) FILTER (target > 0) AS m
    FROM labelled WHERE dt = '{TRAINING_PERIOD}' GROUP BY ALL
) USING (context)
"""

WINDOW_EDGE_SCORES = f"""
WITH {_DISTINCT_SEARCHES_CTE},
windowed AS (
    SELECT codes, event_time::DATE - unnest(range(7))::INT AS window_start FROM arrived WHERE event_time IS NOT NULL
),
{EDGE_REQUESTS_CTE}, {observed_cells("windowed", "window_start")}
SELECT part AS window_start, src, x::INT AS dst, {SCORE} AS score, coalesce(score < 4.5, true) AS weak
FROM observed JOIN requests USING (test_id) GROUP BY part, src, x
"""

LANDING_COUNTS = f"""
SELECT strftime(event_time, '%Y%m%d-%Y%m%d') AS day_label, dest,
       CASE WHEN event_time IS NULL OR NOT {IS_COMPLETE} THEN 'malformed'
            WHEN loaded_at > event_time + INTERVAL 24 HOUR THEN 'late' ELSE 'landed' END AS status,
       count(DISTINCT obs_id) AS n
FROM observations GROUP BY ALL
"""

HOTEL_LABEL_COUNTS = f"""
WITH {CURRENT_CLICKS_CTE}
SELECT partner, hotel_id, dest, count(*) AS click_count, count(*) FILTER (outcome > 0) AS booked,
       count(*) FILTER (outcome IS NULL) AS unlabelled, count(*) FILTER (revision > 1) AS revised
FROM clicks LEFT JOIN hotels USING (hotel_id) GROUP BY ALL
"""

ENCODER_MISMATCHES = f"""
WITH {player_cells_cte(PLAYERS.features.columns)}, {encoding_ctes(f"season IS DISTINCT FROM '{NEW_SEASON}'")}
SELECT nullif(season, '') AS season, column_name, count(*) AS n,
       count(*) FILTER (if(is_category, coalesce(cell, '') = '', value IS NULL)) AS missing,
       count(*) FILTER (if(is_category, place IS NULL,
                           value IS NOT NULL AND coalesce(value NOT BETWEEN cuts[1] AND cuts[-1], true))) AS outside
FROM coded_cells GROUP BY ALL
"""
