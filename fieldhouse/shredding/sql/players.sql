-- One biography per player: the first valid record whose two ids are both still free.
-- uses: readable_documents
WITH RECURSIVE offered AS (
    SELECT row_number() OVER (ORDER BY file_name, delivery_id) AS arrival, unnest(from_json(doc, '{
        "id_espn": "BIGINT", "id_fangraphs": "TEXT", "id_xmlbam": "BIGINT", "name": "TEXT",
        "first_name": "TEXT", "last_name": "TEXT", "name_ascii": "TEXT", "slug": "TEXT",
        "fangraphs_api_route": "TEXT", "headshot": "TEXT", "primary_position": "TEXT",
        "eligible_slots": ["TEXT"], "pro_team": "TEXT", "weight": "TEXT", "display_weight": "TEXT",
        "height": "INT", "display_height": "TEXT", "bats": "TEXT", "throws": "TEXT",
        "date_of_birth": "TEXT", "birth_place": {"city": "TEXT", "country": "TEXT"},
        "debut_year": "INT", "injury_status": "TEXT", "status": "TEXT", "injured": "BOOLEAN",
        "active": "BOOLEAN", "jersey": "INT"}'))
    FROM readable_documents
    WHERE feed = 'player'
), good AS (
    SELECT * REPLACE (
        TRY_CAST(weight AS DECIMAL(5, 1)) AS weight, TRY_CAST(date_of_birth AS DATE) AS date_of_birth
    )
    FROM offered
    WHERE id_espn IS NOT NULL AND name IS NOT NULL
        AND greatest(0, len(primary_position), len(pro_team), len(display_height)) <= 10
        AND greatest(0, len(bats), len(throws)) <= 10
        AND greatest(0, len(id_fangraphs), len(display_weight), len(injury_status), len(status)) <= 20
        AND greatest(0, len(first_name), len(last_name)) <= 100
        AND greatest(0, len(name), len(name_ascii), len(slug)) <= 255
        AND greatest(0, len(fangraphs_api_route), len(headshot)) <= 500
        AND (weight IS NULL OR TRY_CAST(weight AS DECIMAL(5, 1)) IS NOT NULL)
        AND TRY_CAST(date_of_birth AS DATE)::TEXT IS NOT DISTINCT FROM date_of_birth
), tangled AS (
    SELECT row_number() OVER (ORDER BY arrival) AS turn, arrival, id_espn, id_xmlbam
    FROM good
    WHERE id_espn IN (
        SELECT id_espn FROM good WHERE id_xmlbam IS NOT NULL
        QUALIFY count(DISTINCT id_espn) OVER (PARTITION BY id_xmlbam) > 1
    )
), inserts AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS accepted, []::BIGINT[] AS espn, []::BIGINT[] AS xmlbam
    UNION ALL
    SELECT tangled.turn,
        if(list_contains(espn, id_espn) OR list_contains(xmlbam, id_xmlbam), NULL, arrival) AS taken,
        if(taken IS NULL, espn, espn || [id_espn]),
        if(taken IS NULL, xmlbam, xmlbam || [id_xmlbam])
    FROM inserts JOIN tangled ON tangled.turn = inserts.turn + 1
)
SELECT * EXCLUDE (arrival)
FROM good
WHERE arrival NOT IN (SELECT arrival FROM tangled EXCEPT SELECT accepted FROM inserts)
QUALIFY row_number() OVER (PARTITION BY id_espn ORDER BY arrival) = 1
