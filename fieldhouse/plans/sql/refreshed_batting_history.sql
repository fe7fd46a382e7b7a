-- Rows and home runs per season and period once the feed has replaced its season.
-- uses: stat_lines
SELECT season_id, stat_period, count(*) AS row_count, count(*) FILTER (isfinite(HR)) AS hr_rows,
    sum(TRY_CAST(HR::TEXT AS DECIMAL(38, 3))) AS hr_total
FROM (
    SELECT season_id, stat_period, HR FROM stored_batting WHERE season_id <> 2026
    UNION ALL
    SELECT season_id, stat_period, block['HR'] FROM stat_lines WHERE player_type = 'batter'
)
GROUP BY ALL
