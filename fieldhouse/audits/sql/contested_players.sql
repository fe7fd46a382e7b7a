-- The players whom several teams of a league claim, with the first two of those teams.
-- uses: roster_entries
SELECT league_id, season_id, player_id, count(*) AS teams, sum(entries)::BIGINT AS claims,
    list(team_id ORDER BY earliest)[1] AS owner_team_id,
    list(team_id ORDER BY earliest)[2] AS runner_up_team_id
FROM (
    SELECT league_id, season_id, player_id, team_id, count(*) AS entries, min(arrival) AS earliest
    FROM roster_entries
    GROUP BY ALL
)
GROUP BY league_id, season_id, player_id
HAVING teams > 1
