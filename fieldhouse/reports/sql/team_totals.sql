-- The summed counting stats of each team's roster.
-- uses: roster_slots current_stats
SELECT team_id, slot.season_id, count(*) AS players, count(bat.player_id) AS batters,
    count(arm.player_id) AS pitchers, sum(bat.stats['AB']) AS AB, sum(bat.stats['H']) AS H,
    sum(bat.stats['R']) AS R, sum(bat.stats['HR']) AS HR, sum(bat.stats['RBI']) AS RBI,
    sum(bat.stats['SB']) AS SB, sum(arm.stats['OUTS']) AS OUTS, sum(arm.stats['ER']) AS ER,
    sum(arm.stats['K']) AS K, sum(arm.stats['QS']) AS QS, sum(arm.stats['SVHD']) AS SVHD
FROM roster_slots AS slot
LEFT JOIN (FROM current_stats WHERE player_type = 'batter') AS bat USING (player_id, season_id)
LEFT JOIN (FROM current_stats WHERE player_type = 'pitcher') AS arm USING (player_id, season_id)
GROUP BY ALL
