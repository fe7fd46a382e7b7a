-- The loaded players with a finite number of home runs this season, best first.
-- uses: players current_stats
SELECT row_number() OVER (ORDER BY stats['HR'] DESC, id_espn) AS place, id_espn, name,
    primary_position, stats['HR'] AS HR, stats['AVG'] AS AVG, stats['RBI'] AS RBI
FROM players JOIN current_stats ON player_id = id_espn
WHERE player_type = 'batter' AND HR IS NOT NULL
