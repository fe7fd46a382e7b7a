-- The last stat block per player, kind and period.
-- uses: good_stat_blocks
SELECT player_id, season_id, player_type, stat_period, block
FROM good_stat_blocks
QUALIFY row_number() OVER (
    PARTITION BY player_id, player_type, stat_period ORDER BY file_name DESC, delivery_id DESC
) = 1
