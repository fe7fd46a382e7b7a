-- The first valid valuation per player, scenario and position, without its surrogate id.
-- uses: readable_documents
SELECT (doc ->> 'id_espn')::BIGINT AS player_id, 2026 AS season_id, entry.key AS valuation_type,
    entry.value ->> 'primary_position' AS primary_position, entry.value ->> 'tier' AS tier,
    (entry.value ->> 'total_dollars')::DOUBLE AS total_dollars
FROM readable_documents, json_each(doc -> 'valuations') AS entry
WHERE feed = 'player' AND json_type(doc, 'valuations') = 'OBJECT' AND player_id IS NOT NULL
    AND len(primary_position) <= 10 AND greatest(len(valuation_type), len(tier)) <= 20
QUALIFY row_number() OVER (
    PARTITION BY player_id, valuation_type, primary_position ORDER BY file_name, delivery_id
) = 1
