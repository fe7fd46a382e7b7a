-- The stored players in their export types.
SELECT * REPLACE (
    to_json(eligible_slots)::TEXT AS eligible_slots,
    weight::DECIMAL(18, 3) AS weight,
    to_json(birth_place)::TEXT AS birth_place
)
FROM stored_players
