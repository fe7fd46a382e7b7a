-- The first claim on each player per league and season.
-- uses: roster_entries
SELECT player_id, league_id, team_id, season_id, (entry ->> 'keeper_value')::DOUBLE AS draft_value,
    NULL::INT AS draft_round, NULL::INT AS draft_pick
FROM roster_entries
QUALIFY row_number() OVER (PARTITION BY player_id, league_id, season_id ORDER BY arrival) = 1
