-- The deliveries of the four JSON feeds whose text is one JSON object.
SELECT feed, file_name, delivery_id, fetched_at, TRY_CAST(doc AS JSON) AS doc
FROM (
    SELECT 'player' AS feed, * FROM player_feed
    UNION ALL BY NAME SELECT 'league' AS feed, * FROM league_feed
    UNION ALL BY NAME SELECT 'roster' AS feed, * FROM roster_feed
    UNION ALL BY NAME SELECT 'schedule' AS feed, * FROM schedule_feed
)
WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END
