-- The five hitters with the most home runs this season.
-- uses: ranked_hitters
SELECT place::INT AS place, id_espn, name, HR, TRY_CAST(AVG::TEXT AS DECIMAL(4, 3)) AS AVG, RBI
FROM ranked_hitters
WHERE place <= 5
