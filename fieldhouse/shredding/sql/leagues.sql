-- The first valid summary of each league.
-- uses: readable_documents
SELECT (doc ->> 'league_id')::BIGINT AS league_id, (doc ->> 'season_id')::INT AS season_id,
    doc ->> 'league_name' AS league_name, (doc ->> 'scoring_period_id')::INT AS scoring_period_id,
    (doc ->> 'num_teams')::INT AS num_teams,
    (doc ->> 'acquisition_budget')::INT AS acquisition_budget,
    (doc ->> 'draft_auction_budget')::INT AS draft_auction_budget,
    nullif((doc -> 'roster_settings')::TEXT, 'null') AS roster_settings,
    (doc ->> '$.games_started_limits.stat_id')::INT AS gsl_stat_id,
    (doc ->> '$.games_started_limits.min')::DOUBLE AS gsl_min,
    (doc ->> '$.games_started_limits.max_per_scoring_period')::DOUBLE AS gsl_max_per_scoring_period,
    (doc ->> '$.games_started_limits.max_per_matchup')::DOUBLE AS gsl_max_per_matchup
FROM readable_documents
WHERE feed = 'league' AND league_id IS NOT NULL AND season_id IS NOT NULL
    AND coalesce(len(league_name), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY file_name, delivery_id) = 1
