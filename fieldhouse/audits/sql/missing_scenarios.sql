-- The players who lack an expected valuation scenario.
-- uses: players player_valuations
WITH valued AS (
    SELECT id_espn, name, list_sort(list_distinct(list(valuation_type))) AS present,
        ['current', 'preseason', 'ros', 'synthetic', 'updated'] AS expected
    FROM players LEFT JOIN player_valuations ON player_id = id_espn
    GROUP BY id_espn, name
)
SELECT id_espn AS player_id, name,
    [scenario FOR scenario IN expected IF NOT list_contains(present, scenario)] AS missing_scenarios,
    [scenario FOR scenario IN present IF NOT list_contains(expected, scenario)] AS other_scenarios
FROM valued
WHERE NOT list_has_all(present, expected)
