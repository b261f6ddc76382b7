"""DuckDB reference queries for the jobs in :mod:`tallynet.plans.searches`."""

from tallynet.plans.inputs_sql import (
    CONTEXTS_CTE,
    CURRENT_CLICKS_CTE,
    SEARCHES_CTE,
    parse_date_sql,
    percent_sql,
)

FLAT_OBSERVATIONS = """
SELECT obs_id, len(features)::INT AS width, features[1] AS f0, features[2] AS f1, features[3] AS f2,
       features[4] AS f3, features[5] AS f4, features[6] AS f5, features[7] AS f6, features[8] AS f7, target AS f8
FROM observations
"""

CODE_PROFILES = """
SELECT dt, variable::INT AS variable, count(DISTINCT code)::INT AS cardinality,
       min(code) AS lowest, max(code) AS highest, count(*) - count(code) AS missing,
       coalesce(min(code) = 0 AND max(code) = count(DISTINCT code) - 1, false) AS zero_based
FROM (
    SELECT dt, variable, if(variable = 8, target, features[variable + 1]) AS code
    FROM observations, range(9) variables(variable)
)
GROUP BY GROUPING SETS ((dt, variable), (variable))
"""


def _target_percent_sql(keys: str) -> str:
    return percent_sql(
        f"count(*) OVER (PARTITION BY {keys}, target)",
        f"count(*) OVER (PARTITION BY {keys})",
    )


TARGET_PERCENTAGES = f"""
WITH {SEARCHES_CTE}
SELECT obs_id, target, {_target_percent_sql("true")} AS overall_percent,
       {_target_percent_sql("codes[3], codes[5], codes[8]")} AS context_percent,
       {_target_percent_sql("hotel_id")} AS hotel_percent
FROM searches
"""

HOTEL_LIFTS = f"""
WITH {CONTEXTS_CTE}
SELECT hotel_id, hotel_name, count(*) AS searches, count(*) FILTER (target > 0) AS booked,
       sum(forecast) AS expected, booked / nullif(expected, 0) AS lift
FROM (SELECT *, avg((target > 0)::INT) OVER (PARTITION BY context) AS forecast FROM labelled)
LEFT JOIN hotels USING (hotel_id)
WHERE hotel_id IS NOT NULL GROUP BY hotel_id, hotel_name
"""

WINDOW_CONVERSIONS = f"""
WITH {CURRENT_CLICKS_CTE},
windows AS (SELECT DISTINCT *, {parse_date_sql("window_begin")} AS begins, {parse_date_sql("clickdate")} AS ends FROM click_windows)
SELECT w.hotel_id, w.origin_code, w.clickdate, w.window_begin, count(outcome) AS click_count,
       count(*) FILTER (outcome > 0) AS booked, booked / nullif(click_count, 0) AS rate
FROM windows w
LEFT JOIN clicks c
       ON c.hotel_id = w.hotel_id AND c.origin_code = w.origin_code AND {parse_date_sql("c.clickdate")} BETWEEN begins AND ends
WHERE w.hotel_id IS NOT NULL AND w.origin_code IS NOT NULL AND begins IS NOT NULL AND ends IS NOT NULL
GROUP BY w.hotel_id, w.origin_code, w.clickdate, w.window_begin
"""
