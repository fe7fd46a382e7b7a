-- Every element of every readable schedule, numbered in load order.
-- uses: readable_documents
SELECT row_number() OVER (ORDER BY file_name, delivery_id, place) AS arrival, *
FROM (
    SELECT file_name, delivery_id, fetched_at, (doc ->> 'league_id')::BIGINT AS league_id,
        (doc ->> 'season_id')::INT AS season_id, unnest(doc -> '$.matchups[*]') AS game,
        generate_subscripts(json_extract(doc, '$.matchups[*]'), 1) AS place
    FROM readable_documents
    WHERE feed = 'schedule'
)
