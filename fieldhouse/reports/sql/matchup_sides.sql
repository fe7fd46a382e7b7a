-- One row per side of a matchup that has a team, with its score as three numbers if it is valid.
-- uses: matchups
SELECT matchup_id, league_id, season_id, period_id, is_playoff, is_bye_week, side,
    [team1_id, team2_id][side] AS team_id, [team1_score, team2_score][side] AS score,
    [team1_gs_value, team2_gs_value][side] AS gs_value,
    [team1_gs_limit_exceeded, team2_gs_limit_exceeded][side] AS gs_limit_exceeded,
    CASE WHEN score SIMILAR TO '\d{1,3}-\d{1,3}-\d{1,3}' THEN split(score, '-')::BIGINT[] END AS tally
FROM matchups, unnest([1, 2]) AS both_sides(side)
WHERE team_id IS NOT NULL
