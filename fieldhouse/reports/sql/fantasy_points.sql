-- Each owned player's points under the owning league's categories.
-- uses: player_fantasy_assignments category_values
SELECT league_id, season_id, player_id, team_id, coalesce(sum(worth), 0)::DECIMAL(18, 3) AS points,
    count(worth)::INT AS categories_scored
FROM player_fantasy_assignments
LEFT JOIN category_values USING (league_id, season_id, player_id, team_id)
GROUP BY ALL
