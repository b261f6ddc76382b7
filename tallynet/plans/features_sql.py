"""DuckDB queries that reproduce the results of :mod:`tallynet.plans.features`."""

from tallynet.plans.inputs import HOLDOUT_PERIOD, NEW_SEASON, PLAYERS, TRAINING_PERIOD
from tallynet.plans.inputs_sql import (
    CURRENT_CLICKS_CTE,
    encoded_players_cte,
    encoding_ctes,
    parse_date_sql,
    player_cells_cte,
    text,
)

CODED_PLAYERS = f"""
WITH {encoded_players_cte()}
SELECT row_id, {text("features")} AS features, target FROM coded WHERE target IS NOT NULL
"""

CODED_NEW_SEASON = f"""
WITH {encoded_players_cte(f"season IS DISTINCT FROM '{NEW_SEASON}'")}
SELECT row_id, {text("features")} AS features, target FROM coded WHERE season = '{NEW_SEASON}'
"""

_TRAINING_DAYS, _HOLDOUT_DAYS = (
    f"clickdate BETWEEN {period.replace('-', ' AND ')}"
    for period in (TRAINING_PERIOD, HOLDOUT_PERIOD)
)
_CLICK_CELL_CTES = f"""{CURRENT_CLICKS_CTE},
cells AS (
    SELECT click_id, clickdate, default_dates, outcome, unnest(range(6)) AS column_name,
           unnest([true, true, true, false, false, false]) AS is_category,
           coalesce(nullif(unnest([origin_code, destination_code, device]), ''), 'NA') AS category,
           unnest([NULL, NULL, NULL, CASE WHEN isfinite(star_rating) THEN star_rating END,
                   {parse_date_sql("checkout")} - {parse_date_sql("checkin")}, {parse_date_sql("checkin")} - {parse_date_sql("clickdate")}]) AS value
    FROM clicks LEFT JOIN hotels USING (hotel_id) WHERE outcome IS NOT NULL
)"""
_CLICK_CODES = """codes[1] AS origin, coalesce(default_dates::INT, -1) AS default_dates, codes[2] AS destination,
       codes[3] AS device, codes[4] AS stars, codes[5] AS stay, codes[6] AS lead_time, outcome AS target
FROM (SELECT click_id, clickdate, default_dates, outcome, list(code ORDER BY column_name) AS codes
      FROM coded_cells GROUP BY ALL)"""

CODED_CLICKS_WITHOUT_NOISE = f"""
WITH {_CLICK_CELL_CTES}, {encoding_ctes()}
SELECT click_id, {_CLICK_CODES}
"""

CLICKS_CODED_BY_TRAINING_DAYS = f"""
WITH {_CLICK_CELL_CTES}, {encoding_ctes(_TRAINING_DAYS)}
SELECT click_id, {_TRAINING_DAYS} AS trains, {_CLICK_CODES}
WHERE {_TRAINING_DAYS} OR {_HOLDOUT_DAYS}
"""

NUMBER_PROFILES = f"""
WITH {player_cells_cte([*PLAYERS.features.numeric, PLAYERS.target])}
SELECT column_name, count(*) FILTER (regexp_full_match(coalesce(cell, ''), ' *')) AS blanks,
       count(value) AS numbers, count(*) - blanks - numbers AS unreadable,
       count(DISTINCT value) AS distinct_numbers, min(value) AS lowest, max(value) AS highest
FROM cells GROUP BY column_name
"""

_BUCKET_SIZES_SQL = f"""{encoding_ctes()}
SELECT column_name, code,
       CASE WHEN code < 0 THEN NULL WHEN len(cuts) < 3 THEN cuts[1] ELSE cuts[code + 1] END AS lower_bound,
       CASE WHEN code < 0 THEN NULL WHEN len(cuts) < 3 THEN cuts[-1] ELSE cuts[code + 2] END AS upper_bound,
       count(*) AS n
FROM coded_cells GROUP BY ALL
"""

BUCKET_SIZES = f"WITH {player_cells_cte(PLAYERS.features.numeric)}, {_BUCKET_SIZES_SQL}"

PROBABILITY_BUCKET_SIZES = f"""
WITH cells AS (
    SELECT 'probability' AS column_name, if(isfinite(probability), probability, NULL) AS value,
           '' AS category, false AS is_category
    FROM stored_probabilities
), {_BUCKET_SIZES_SQL}"""

CATEGORY_CODES = f"""
WITH {player_cells_cte([*PLAYERS.features.categories, "birth_place", "player"])}
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS code,
       count(*) AS n
FROM cells GROUP BY column_name, category
"""

BIRTH_DATES = """
SELECT row_id,
       CASE WHEN regexp_full_match(birthdate, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
            THEN try_strptime(birthdate, '%B %d, %Y')::DATE END AS birth_date,
       CASE WHEN coalesce(birthdate, '') = '' THEN 'missing'
            WHEN birth_date IS NULL THEN 'invalid' ELSE 'parsed' END AS status
FROM player_stats
"""
