-- Each current stat line, with its finite stats as a map.
-- uses: stat_lines stat_values
SELECT player_id, season_id, player_type,
    map_from_entries(list((stat, amount)) FILTER (stat IS NOT NULL)) AS stats
FROM stat_lines LEFT JOIN stat_values USING (player_id, season_id, player_type, stat_period)
WHERE stat_period = 'espn_current'
GROUP BY ALL
