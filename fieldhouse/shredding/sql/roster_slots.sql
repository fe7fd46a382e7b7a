-- The first valid slot per team, player and season.
-- uses: slots_per_file
SELECT * EXCLUDE (arrival, delivery_id)
FROM slots_per_file
QUALIFY row_number() OVER (PARTITION BY team_id, player_id, season_id ORDER BY arrival) = 1
