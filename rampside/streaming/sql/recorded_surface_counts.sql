-- The other flights in each taxi phase at every recorded landing, by comparing all pairs.
-- uses: recorded_arrivals
WITH phases AS (
    SELECT
        gufi, unnest([1, 2, 3, 4]) AS phase,
        unnest([arrival_aerodrome_icao_name, arrival_aerodrome_icao_name,
                departure_aerodrome_icao_name, departure_aerodrome_icao_name]) AS airport_icao,
        unnest([arrival_runway_actual_time, arrival_movement_area_actual_time,
                departure_stand_actual_time, departure_movement_area_actual_time]) AS began,
        unnest([arrival_movement_area_actual_time, arrival_stand_actual_time,
                departure_movement_area_actual_time, departure_runway_actual_time]) AS ended
    FROM first_flight_rows
)
SELECT
    a.gufi, a.airport_icao,
    count(*) FILTER (phase = 1) AS arr_runway_ama_count,
    count(*) FILTER (phase = 2) AS ama_gate_count,
    count(*) FILTER (phase = 3) AS dep_stand_ama_count,
    count(*) FILTER (phase = 4) AS dep_ama_runway_count,
    count(phase) AS total_flights_on_surface
FROM recorded_arrivals a
LEFT JOIN phases p
  ON p.airport_icao = a.airport_icao AND p.gufi <> a.gufi AND began <= landing AND landing < ended
WHERE landing IS NOT NULL
GROUP BY ALL
