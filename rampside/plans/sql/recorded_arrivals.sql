-- Every arrival at a modelled airport as first recorded, with its legs in seconds.
-- uses: first_flight_rows
SELECT
    airport_icao, gufi, excluded_runways,
    nullif(arrival_runway_actual, '') AS runway,
    nullif(arrival_stand_actual, '') AS stand,
    coalesce(nullif(regexp_extract(stand, '^[A-Za-z]+'), ''), stand[1]) AS terminal,
    nullif(carrier, '') AS carrier,
    nullif(aircraft_type, '') AS aircraft_type,
    arrival_runway_actual_time AS landing,
    arrival_stand_actual_time AS parking,
    date_diff('us', landing, arrival_movement_area_actual_time) / 1e6 AS ama,
    date_diff('us', arrival_movement_area_actual_time, parking) / 1e6 AS ramp,
    date_diff('us', landing, parking) / 1e6 AS total,
    coalesce(landing BETWEEN start_time AND end_time, false) AS is_training,
    coalesce(landing BETWEEN validate_start_time AND validate_end_time, false) AS is_validation
FROM first_flight_rows
JOIN airports ON arrival_aerodrome_icao_name = airport_icao
