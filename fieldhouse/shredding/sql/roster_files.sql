-- The readable roster files that name their team, league and season.
-- uses: readable_documents
SELECT file_name, delivery_id, fetched_at, doc, (doc ->> 'team_id')::BIGINT AS team_id,
    (doc ->> 'league_id')::BIGINT AS league_id, (doc ->> 'season_id')::INT AS season_id
FROM readable_documents
WHERE feed = 'roster' AND team_id IS NOT NULL AND league_id IS NOT NULL AND season_id IS NOT NULL
