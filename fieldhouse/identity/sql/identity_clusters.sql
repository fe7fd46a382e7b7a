-- Each player id with the lowest id that shared provider ids connect it to.
-- uses: readable_documents
WITH RECURSIVE held AS (
    SELECT DISTINCT (doc ->> 'id_espn')::BIGINT AS id_espn,
        unnest(['x' || (doc ->> 'id_xmlbam'), 'f' || nullif(doc ->> 'id_fangraphs', '')]) AS other_id
    FROM readable_documents
    WHERE feed = 'player' AND id_espn IS NOT NULL
), reached AS (
    SELECT id_espn, id_espn AS origin FROM held
    UNION
    SELECT theirs.id_espn, origin
    FROM reached JOIN held AS ours USING (id_espn) JOIN held AS theirs USING (other_id)
)
SELECT id_espn, min(origin) AS cluster_id, count(DISTINCT origin) AS cluster_size
FROM reached
GROUP BY id_espn
