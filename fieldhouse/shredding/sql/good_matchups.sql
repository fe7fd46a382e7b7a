-- Every valid matchup on offer.
-- uses: scheduled_games
SELECT arrival, delivery_id, fetched_at, (game ->> 'matchup_id')::BIGINT AS matchup_id, league_id,
    season_id, (game ->> 'period_id')::INT AS period_id,
    if(json_exists(game, 'is_playoff'), (game ->> 'is_playoff')::BOOLEAN, false) AS is_playoff,
    if(json_exists(game, 'is_bye_week'), (game ->> 'is_bye_week')::BOOLEAN, false) AS is_bye_week,
    (game ->> 'team1_id')::BIGINT AS team1_id, game ->> 'team1_score' AS team1_score,
    (game ->> 'team2_id')::BIGINT AS team2_id, game ->> 'team2_score' AS team2_score,
    (game ->> 'winner_id')::BIGINT AS winner_id,
    (game ->> '$.team1_games_started.value')::DOUBLE AS team1_gs_value,
    (game ->> '$.team1_games_started.limit_exceeded')::BOOLEAN AS team1_gs_limit_exceeded,
    (game ->> '$.team1_games_started.exceeded_on_scoring_period')::INT
        AS team1_gs_exceeded_on_scoring_period,
    (game ->> '$.team2_games_started.value')::DOUBLE AS team2_gs_value,
    (game ->> '$.team2_games_started.limit_exceeded')::BOOLEAN AS team2_gs_limit_exceeded,
    (game ->> '$.team2_games_started.exceeded_on_scoring_period')::INT
        AS team2_gs_exceeded_on_scoring_period
FROM scheduled_games
WHERE matchup_id IS NOT NULL AND league_id IS NOT NULL AND season_id IS NOT NULL
    AND period_id IS NOT NULL AND greatest(0, len(team1_score), len(team2_score)) <= 20
