-- Every roster entry that names a player, numbered in load order.
-- uses: roster_files
WITH position_fields AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$.' || field) AS held
    FROM roster_files, unnest([
        'c', 'first_base', 'second_base', 'third_base', 'shortstop', 'util', 'outfield', 'sp', 'rp',
        'bench', 'injured_list'
    ]) WITH ORDINALITY AS fields(field, turn)
)
SELECT row_number() OVER (ORDER BY file_name, delivery_id, turn, item.key::INT) AS arrival,
    delivery_id, team_id, league_id, season_id, field, item.value AS entry,
    (item.value ->> 'player_id')::BIGINT AS player_id
FROM position_fields, json_each(if(json_type(held) = 'ARRAY', held, json_array(held))) AS item
WHERE player_id IS NOT NULL
