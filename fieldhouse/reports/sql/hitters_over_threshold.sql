-- Every hitter with more than 30 home runs this season.
-- uses: ranked_hitters
SELECT * FROM ranked_hitters WHERE HR > 30
