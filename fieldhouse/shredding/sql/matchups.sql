-- The first valid version of each matchup.
-- uses: good_matchups
SELECT * EXCLUDE (arrival, delivery_id, fetched_at)
FROM good_matchups
QUALIFY row_number() OVER (PARTITION BY matchup_id ORDER BY arrival) = 1
