-- Each valuation's rank by dollars within its season, scenario and position.
-- uses: players player_valuations
SELECT season_id, valuation_type, valued.primary_position, player_id, name, total_dollars,
    rank() OVER (
        PARTITION BY season_id, valuation_type, valued.primary_position
        ORDER BY total_dollars DESC NULLS LAST
    )::INT AS position_rank
FROM (
    SELECT * REPLACE (if(isfinite(total_dollars), total_dollars, NULL) AS total_dollars)
    FROM player_valuations
) AS valued
LEFT JOIN players ON id_espn = player_id
