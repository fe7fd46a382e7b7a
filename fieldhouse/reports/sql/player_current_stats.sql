-- Every player with current batting, once per valuation.
-- uses: players current_stats player_valuations
SELECT id_espn, name, players.primary_position, pro_team, stats['AVG'] AS AVG, stats['HR'] AS HR,
    stats['RBI'] AS RBI, stats['SB'] AS SB, valuation_type,
    valued.primary_position AS valuation_position,
    if(isfinite(total_dollars), total_dollars, NULL) AS total_dollars, tier
FROM players
LEFT JOIN current_stats ON current_stats.player_id = id_espn AND player_type = 'batter'
LEFT JOIN player_valuations AS valued ON valued.player_id = id_espn
