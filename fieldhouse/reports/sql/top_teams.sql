-- The five teams with the best win percentage.
-- uses: teams
SELECT row_number() OVER (ORDER BY teams.win_percentage DESC NULLS LAST, team_id)::INT AS place,
    team_id, team_name, wins, losses, round(win_percentage, 3)::DECIMAL(5, 3) AS win_percentage
FROM teams
WHERE wins IS NOT NULL
QUALIFY place <= 5
