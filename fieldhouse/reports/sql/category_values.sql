-- Each owned player's value in each scoring category of the owning league.
-- uses: player_fantasy_assignments league_scoring_categories stat_values
SELECT league_id, season_id, player_id, team_id, stat_type, stat_id, stat_name,
    amount::TEXT::DECIMAL(18, 3) AS stat_value, if(is_reverse, -stat_value, stat_value) AS worth
FROM player_fantasy_assignments
JOIN league_scoring_categories USING (league_id)
JOIN stat_values USING (player_id, season_id)
WHERE stat_period = 'espn_current' AND stat = if(stat_name = 'K/9', 'k_per_9', stat_name)
    AND stat_type = if(player_type = 'batter', 'batting', 'pitching')
