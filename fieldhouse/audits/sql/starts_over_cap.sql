-- Each team's pitcher starts against its league's cap.
-- uses: matchup_sides leagues
SELECT league_id, team_id, count(*) AS matchups,
    count(*) FILTER (gs_value > gsl_max_per_matchup) AS over_cap,
    sum(greatest(gs_value - gsl_max_per_matchup, 0)) AS excess_starts,
    count(*) FILTER (gs_limit_exceeded <> (gs_value > gsl_max_per_matchup)) AS flag_conflicts
FROM matchup_sides JOIN leagues USING (league_id)
WHERE isfinite(gs_value) AND isfinite(gsl_max_per_matchup)
GROUP BY ALL
