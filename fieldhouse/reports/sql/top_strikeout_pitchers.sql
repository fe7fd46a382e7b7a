-- The five pitchers with the most strikeouts this season.
-- uses: players current_stats
SELECT row_number() OVER (ORDER BY stats['K'] DESC, id_espn)::INT AS place, id_espn, name,
    stats['K'] AS K, TRY_CAST(stats['ERA']::TEXT AS DECIMAL(4, 2)) AS ERA,
    TRY_CAST(stats['WHIP']::TEXT AS DECIMAL(4, 2)) AS WHIP
FROM players JOIN current_stats ON player_id = id_espn
WHERE player_type = 'pitcher' AND K IS NOT NULL
QUALIFY place <= 5
