-- Each player's age in whole years on June 30, 2026.
-- uses: players
SELECT id_espn, name, date_of_birth, CASE WHEN date_of_birth <= DATE '2026-06-30'
    THEN (2026 - year(date_of_birth) - if(month(date_of_birth) > 6, 1, 0))::INT
END AS age
FROM players
