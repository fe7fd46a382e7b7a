-- Every valid stat block on offer, as a map, with its kind of player and its period.
-- uses: readable_documents player_types
SELECT file_name, delivery_id, fetched_at, id_espn AS player_id, 2026 AS season_id, player_type,
    period.value AS stat_period,
    json_extract(doc, '$.stats.' || period.key)::MAP(TEXT, DOUBLE) AS block
FROM readable_documents JOIN player_types USING (delivery_id), unnest(map_entries(MAP {
    'espn.projections': 'espn_proj', 'espn.current_season': 'espn_current',
    'espn.previous_season': 'espn_previous', 'espn.last_7_games': 'espn_last_7',
    'espn.last_15_games': 'espn_last_15', 'espn.last_30_games': 'espn_last_30',
    'savant.all': 'savant_all', 'savant.vs_r': 'savant_vs_r', 'savant.vs_l': 'savant_vs_l'
})) AS periods(period)
WHERE feed = 'player' AND id_espn IS NOT NULL AND cardinality(block) > 0 AND greatest(
    0, abs(block['swings']), abs(block['takes']), abs(block['whiffs']),
    if(player_type = 'batter', abs(block['barrels_total']), 0)
) < 2147483647.5
