-- The first valid scoring category per league, stat type and stat id.
-- uses: readable_documents
SELECT (doc ->> 'league_id')::BIGINT AS league_id, kind.key AS stat_type,
    (item.value ->> 'stat_id')::INT AS stat_id, item.value ->> 'name' AS stat_name,
    if(json_exists(item.value, 'is_reverse'), (item.value ->> 'is_reverse')::BOOLEAN, false)
        AS is_reverse,
    item.key::INT AS sort_order
FROM readable_documents, json_each(doc -> 'scoring_categories') AS kind,
    json_each(kind.value) AS item
WHERE feed = 'league' AND league_id IS NOT NULL AND stat_id IS NOT NULL
    AND len(stat_type) <= 10 AND len(stat_name) <= 20
QUALIFY row_number() OVER (
    PARTITION BY league_id, stat_type, stat_id ORDER BY file_name, delivery_id, sort_order
) = 1
