"""DuckDB reference queries for the jobs in :mod:`tallynet.plans.storage`."""

from tallynet.plans.inputs import HOLDOUT_PERIOD, TRAINING_PERIOD
from tallynet.plans.inputs_sql import IS_COMPLETE, SEARCHES_CTE, parse_date_sql, text

WINDOW_LENGTHS = f"""
SELECT hotel_id, nullif(origin_code, '') AS origin_code, clickdate, window_begin,
       ({parse_date_sql("clickdate")} - {parse_date_sql("window_begin")})::INT AS window_days
FROM click_windows
"""

PLAYER_REMARKS = """
SELECT row_id, nullif(player, '') AS player, nullif(remark, '') AS remark, nullif(season, '') AS season,
       coalesce(len(string_split(nullif(remark, ''), chr(10))), 0)::INT AS lines
FROM player_stats
"""

SHAPE_COUNTS = """
SELECT dt, CASE WHEN features IS NULL THEN 'no_features' WHEN len(features) != 8 THEN 'wrong_width'
                WHEN list_count(features) != 8 THEN 'null_code' WHEN target IS NULL THEN 'no_target'
                ELSE 'complete' END AS status,
       count(*) AS n, count(DISTINCT obs_id) AS distinct_ids
FROM observations GROUP BY ALL
"""

TABLE_SIZES = """
SELECT unnest(['folder', 'catalog']) AS source, table_name, row_count IS NOT NULL AS found, row_count,
       column_count::INT AS column_count
FROM (
    SELECT 'hotels' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE hotels)) AS column_count
    FROM hotels
    UNION ALL SELECT 'partner_clicks', count(*), (SELECT count(*) FROM (DESCRIBE partner_clicks)) FROM partner_clicks
    UNION ALL SELECT 'click_windows', count(*), (SELECT count(*) FROM (DESCRIBE click_windows)) FROM click_windows
    UNION ALL SELECT 'adjusted_training', NULL, NULL
)
"""

REQUESTED_PERIODS = f"""
SELECT request, dest, count(*) AS n, min(event_time) AS first_event, max(event_time) AS last_event
FROM observations
JOIN (VALUES ('topology', '20230402-20230408', NULL), ('holdout', '{HOLDOUT_PERIOD}', NULL),
             ('training', '{TRAINING_PERIOD}', 'velmarra'), ('subrange', '20230402-20230405', NULL)
     ) requests(request, period, region) ON dt = period AND dest = coalesce(region, dest)
GROUP BY ALL
"""

STORE_AFTER_RERUN = f"""
SELECT dt, dest, count(*) AS n, count(DISTINCT obs_id) AS distinct_ids,
       count(*) FILTER ({IS_COMPLETE}) AS complete_rows
FROM (
    SELECT * FROM observations WHERE dt != '{TRAINING_PERIOD}' AND loaded_at < event_time + INTERVAL 1 HOUR
    UNION ALL SELECT DISTINCT * FROM observations WHERE dt = '{TRAINING_PERIOD}' AND {IS_COMPLETE}
)
GROUP BY ALL
"""

MERGED_COUNTS = f"""
WITH {SEARCHES_CTE}
SELECT dest, {text("codes")} AS assignment, count(*) AS n, min(dt) AS first_dt, max(dt) AS last_dt
FROM searches GROUP BY ALL
"""
