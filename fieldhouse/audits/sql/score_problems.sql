-- The sides whose score is invalid or differs from their category results.
-- uses: matchup_sides matchup_categories
SELECT matchup_id, side, league_id, team_id, score, count(*) FILTER (result = 'WIN') AS wins,
    count(*) FILTER (result = 'LOSS') AS losses, count(*) FILTER (result = 'TIE') AS ties,
    if(tally IS NULL, 'bad_score', 'mismatch') AS problem
FROM matchup_sides JOIN matchup_categories USING (matchup_id, team_id)
WHERE is_bye_week IS NOT TRUE
GROUP BY matchup_id, side, league_id, team_id, score, tally
HAVING tally IS DISTINCT FROM [wins, losses, ties]
