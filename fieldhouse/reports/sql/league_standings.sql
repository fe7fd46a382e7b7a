-- The teams of each league in order of win percentage.
-- uses: teams
SELECT league_id,
    row_number() OVER (PARTITION BY league_id ORDER BY win_percentage DESC NULLS FIRST, team_id)::INT
        AS place,
    team_id, team_name, wins, losses, ties, win_percentage, games_back
FROM teams
