-- How many leagues own each player in 2026, and what owners paid.
-- uses: players player_fantasy_assignments
WITH owned AS (FROM player_fantasy_assignments WHERE season_id = 2026)
SELECT id_espn AS player_id, name, count(league_id) AS leagues_owned,
    leagues_owned / (SELECT nullif(count(DISTINCT league_id), 0) FROM owned) AS owned_share,
    avg(draft_value) AS mean_draft_value, median(draft_value) AS median_draft_value,
    max(draft_value) AS max_draft_value
FROM players LEFT JOIN owned ON owned.player_id = id_espn
GROUP BY id_espn, name
