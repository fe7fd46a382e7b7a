-- The mean of the main stats per primary position and period.
-- uses: players stat_values
SELECT primary_position, stat_period, stat, count(*) AS players,
    sum(amount::TEXT::DECIMAL(38, 3))::TEXT::DOUBLE / count(*) AS mean_value
FROM stat_values JOIN players ON id_espn = player_id
WHERE if(
    player_type = 'batter',
    stat IN ('HR', 'RBI', 'SB', 'AVG', 'OBP', 'SLG'),
    stat IN ('K', 'ERA', 'WHIP')
)
GROUP BY ALL
