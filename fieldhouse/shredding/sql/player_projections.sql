-- The first non-empty blob per player, source, period and kind of player.
-- uses: readable_documents player_types
SELECT id_espn AS player_id, 2026 AS season_id, split_part(path, '.', 1) AS projection_source,
    CASE path
        WHEN 'fangraphs.projections' THEN 'preseason' WHEN 'fangraphs.projs_updated' THEN 'updated'
        ELSE split_part(path, '.', 2)
    END AS projection_period,
    replace(player_type, 'batter', 'hitter') AS player_type,
    json_extract(doc, '$.stats.' || path)::TEXT AS projections
FROM readable_documents JOIN player_types USING (delivery_id), unnest([
    'fangraphs.projections', 'fangraphs.projs_updated', 'fangraphs.ros', 'savant.statcast',
    'savant.home_runs', 'savant.sprint_speed', 'savant.swing_take', 'savant.expected_statistics',
    'savant.pitch_arsenal'
]) AS blobs(path)
WHERE feed = 'player' AND id_espn IS NOT NULL
    AND projections NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '{}', '[]')
QUALIFY row_number() OVER (
    PARTITION BY id_espn, path, player_type ORDER BY file_name, delivery_id
) = 1
