-- The adds, drops and lineup moves between successive snapshots of each team.
-- uses: roster_files slots_per_file
WITH steps AS (
    SELECT team_id, season_id, delivery_id, fetched_at, lag(delivery_id) OVER (
        PARTITION BY team_id, season_id ORDER BY fetched_at, delivery_id
    ) AS previous
    FROM roster_files
    QUALIFY previous IS NOT NULL
), seen AS (
    SELECT steps.*, player_id, lineup_slot AS old_slot
    FROM steps JOIN slots_per_file AS slot ON slot.delivery_id = previous
    UNION ALL BY NAME
    SELECT steps.*, player_id, lineup_slot AS new_slot
    FROM steps JOIN slots_per_file USING (delivery_id)
)
SELECT team_id, season_id, delivery_id, fetched_at, player_id,
    CASE WHEN count(old_slot) = 0 THEN 'add' WHEN count(new_slot) = 0 THEN 'drop' ELSE 'move' END
        AS move_type,
    max(old_slot) AS from_slot, max(new_slot) AS to_slot
FROM seen
GROUP BY ALL
HAVING from_slot IS DISTINCT FROM to_slot
