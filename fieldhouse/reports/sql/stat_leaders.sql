-- Each league's five leading owned players per scoring category.
-- uses: category_values
SELECT league_id, stat_type, stat_id, stat_name,
    row_number() OVER (PARTITION BY league_id, stat_type, stat_id ORDER BY worth DESC, player_id)::INT
        AS place,
    player_id, team_id, stat_value
FROM category_values
QUALIFY place <= 5
