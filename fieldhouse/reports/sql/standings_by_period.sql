-- Every team's running record and place after each regular-season period.
-- uses: matchup_sides
WITH counted AS (
    FROM matchup_sides
    WHERE is_playoff IS NOT TRUE AND is_bye_week IS NOT TRUE AND list_sum(tally) > 0
    QUALIFY count(*) OVER (PARTITION BY matchup_id) = 2
), records AS (
    SELECT DISTINCT league_id, season_id, period_id, team_id,
        (sum(tally[1]) OVER so_far)::BIGINT AS wins, (sum(tally[2]) OVER so_far)::BIGINT AS losses,
        (sum(tally[3]) OVER so_far)::BIGINT AS ties
    FROM counted
    WINDOW so_far AS (PARTITION BY league_id, season_id, team_id ORDER BY period_id)
), shares AS (
    SELECT *, round((2 * wins + ties) * 50000 // (wins + losses + ties) * 0.00001, 4)::DECIMAL(5, 4)
        AS win_percentage
    FROM records
)
SELECT *,
    rank() OVER (PARTITION BY league_id, season_id, period_id ORDER BY win_percentage DESC)::INT
        AS place
FROM shares
