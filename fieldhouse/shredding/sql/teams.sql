-- The first valid roster file of each team. Seven counters are 0 where their key is absent.
-- uses: roster_files
WITH counted AS (
    SELECT *, [
        if(json_exists(doc, path), (doc ->> path)::INT, 0) FOR path IN [
            '$.record.wins', '$.record.losses', '$.record.ties', '$.transactions.budget_spent',
            '$.transactions.acquisitions', '$.transactions.drops', '$.transactions.trades'
        ]
    ] AS counters, doc ->> '$.record.percentage' AS won, doc ->> '$.record.games_back' AS behind
    FROM roster_files
)
SELECT team_id, league_id, season_id, doc ->> 'team_name' AS team_name,
    doc ->> 'team_abbrev' AS team_abbrev, doc ->> 'team_logo' AS team_logo,
    doc ->> 'primary_owner' AS primary_owner, (doc -> 'owners')::TEXT[] AS owners,
    counters[1] AS wins, counters[2] AS losses, counters[3] AS ties,
    TRY_CAST(won AS DECIMAL(5, 4)) AS win_percentage,
    TRY_CAST(behind AS DECIMAL(5, 1)) AS games_back, counters[4] AS budget_spent,
    (doc ->> '$.transactions.budget_remaining')::INT AS budget_remaining,
    counters[5] AS acquisitions, counters[6] AS drops, counters[7] AS trades,
    (doc ->> '$.transactions.waiver_rank')::INT AS waiver_rank
FROM counted
WHERE coalesce(len(team_name), 0) <= 255 AND coalesce(len(team_abbrev), 0) <= 10
    AND coalesce(len(team_logo), 0) <= 500 AND coalesce(len(primary_owner), 0) <= 100
    AND (won IS NULL) = (win_percentage IS NULL) AND (behind IS NULL) = (games_back IS NULL)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY file_name, delivery_id) = 1
