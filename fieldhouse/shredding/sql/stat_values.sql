-- One row per finite stat of each stat line, with the fallback keys resolved.
-- uses: stat_lines
WITH given AS (
    SELECT player_id, season_id, player_type, stat_period, entry, CASE
        WHEN player_type = 'pitcher' THEN regexp_replace(entry.key, '^P_(H|R|HR|BB|IBB)$', '\1')
        WHEN entry.key = 'K' THEN 'SO'
        ELSE regexp_replace(entry.key, '^B_(BB|IBB|SO)$', '\1')
    END AS stat
    FROM stat_lines, unnest(map_entries(block)) AS entries(entry)
    WHERE entry.value IS NOT NULL
)
SELECT player_id, season_id, player_type, stat_period, stat,
    first(entry.value ORDER BY entry.key <> stat, entry.key) AS amount
FROM given
GROUP BY ALL
HAVING isfinite(amount)
