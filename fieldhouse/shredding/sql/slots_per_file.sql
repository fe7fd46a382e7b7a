-- The lineup slots that each roster file would give if it were loaded alone.
-- uses: roster_entries
WITH dated AS (
    SELECT *, regexp_extract(
        entry ->> 'acquisition_date',
        '^(\d{4})-?(\d\d)-?(\d\d)(?:([T ][\d:.]+)(?:Z|([+-])(\d\d):?(\d\d))?)?$',
        ['y', 'm', 'd', 'clock', 'sign', 'zone_h', 'zone_m']
    ) AS part
    FROM roster_entries
)
SELECT arrival, delivery_id, team_id, league_id, season_id, player_id,
    if(json_exists(entry, 'lineup_slot'), entry ->> 'lineup_slot', upper(field)) AS lineup_slot,
    entry ->> 'acquisition_type' AS acquisition_type,
    TRY_CAST(concat_ws('-', part.y, part.m, part.d) || part.clock AS TIMESTAMP) - to_minutes(coalesce(
        TRY_CAST(part.sign || part.zone_h AS INT) * 60 + TRY_CAST(part.sign || part.zone_m AS INT), 0
    )) AS acquisition_date,
    (entry ->> 'keeper_value')::INT AS keeper_value,
    entry ->> 'eligible_date_by_position' AS eligible_date_by_position
FROM dated
WHERE len(lineup_slot) <= 20 AND coalesce(len(acquisition_type), 0) <= 20
QUALIFY row_number() OVER (PARTITION BY delivery_id, player_id ORDER BY arrival) = 1
