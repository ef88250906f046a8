-- The fragile flight columns, unchanged but for empty strings.
SELECT
    row_id,
    nullif(gufi, '') AS gufi,
    nullif(carrier, '') AS carrier,
    nullif(arrival_stand_actual, '') AS arrival_stand_actual,
    nullif(arrival_stand_user, '') AS arrival_stand_user,
    nullif(departure_stand_user, '') AS departure_stand_user,
    nullif(arrival_runway_actual, '') AS arrival_runway_actual,
    nullif(departure_runway_actual, '') AS departure_runway_actual,
    arrival_runway_actual_time, arrival_movement_area_actual_time, arrival_stand_actual_time,
    departure_stand_initial_time
FROM flights
