-- Whether each player record is a batter's or a pitcher's, and what decided it.
-- uses: readable_documents
WITH probes AS (
    SELECT delivery_id, path, turn, json_keys(doc, '$.stats.' || path) AS held
    FROM readable_documents, unnest([
        'espn.projections', 'espn.current_season', 'espn.previous_season', 'espn.last_7_games',
        'espn.last_15_games', 'espn.last_30_games', 'fangraphs.projections',
        'fangraphs.projs_updated', 'fangraphs.ros', 'savant.all', 'savant.vs_r', 'savant.vs_l'
    ]) WITH ORDINALITY AS probed(path, turn)
    WHERE feed = 'player'
), findings AS (
    SELECT delivery_id, path, CASE
        WHEN held && ['AB', 'AVG', 'B_BB', 'B_SO', 'OBP', 'SLG', 'singles'] THEN 'batter'
        WHEN held && ['IP', 'ERA', 'WHIP', 'K', 'ER', 'P_H', 'P_BB', 'P_HR', 'P_R'] THEN 'pitcher'
    END AS found
    FROM probes
    WHERE found IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY turn) = 1
), markers AS (
    SELECT delivery_id, (doc ->> 'id_espn')::BIGINT AS id_espn, CASE lower(doc ->> 'player_type')
        WHEN 'batter' THEN 'batter' WHEN 'hitter' THEN 'batter' WHEN 'pitcher' THEN 'pitcher'
    END AS marked
    FROM readable_documents
    WHERE feed = 'player'
)
SELECT delivery_id, id_espn, coalesce(marked, found, 'pitcher') AS player_type,
    if(marked IS NULL, coalesce(path, 'default'), 'marker') AS decided_by
FROM markers LEFT JOIN findings USING (delivery_id)
