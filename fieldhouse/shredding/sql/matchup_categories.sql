-- The first valid result per matchup, team and category. Rows without a team all stay.
-- uses: scheduled_games
WITH sides AS (
    SELECT arrival, side, (game ->> 'matchup_id')::BIGINT AS matchup_id,
        (game ->> format('$.team{}_id', side))::BIGINT AS team_id,
        CASE
            WHEN (game ->> 'is_bye_week') IS DISTINCT FROM 'true'
                THEN json_extract(game, format('$.team{}_categories', side))
            WHEN side = 1 THEN '[{"category": "BYE", "result": "BYE"}]'::JSON
        END AS results
    FROM scheduled_games, unnest([1, 2]) AS both_sides(side)
)
SELECT matchup_id, team_id, item.value ->> 'category' AS category,
    (item.value ->> 'value')::DOUBLE AS value, item.value ->> 'result' AS result
FROM sides, json_each(results) AS item
WHERE matchup_id IS NOT NULL AND len(category) <= 20 AND coalesce(len(result), 0) <= 10
QUALIFY team_id IS NULL OR row_number() OVER (
    PARTITION BY matchup_id, team_id, category ORDER BY arrival, side, item.key::INT
) = 1
