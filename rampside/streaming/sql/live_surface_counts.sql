-- The other flights in each taxi phase at every landing. A phase without an end lasts until the
-- flight's last milestone, and 30 minutes at most.
-- uses: latest_flight_rows
WITH phases AS (
    SELECT
        gufi, unnest([1, 2, 3, 4]) AS phase,
        unnest([arrival_aerodrome_icao_name, arrival_aerodrome_icao_name,
                departure_aerodrome_icao_name, departure_aerodrome_icao_name]) AS airport_icao,
        unnest([arrival_runway_actual_time, arrival_movement_area_actual_time,
                departure_stand_actual_time, departure_movement_area_actual_time]) AS began,
        unnest([arrival_movement_area_actual_time, arrival_stand_actual_time,
                departure_movement_area_actual_time, departure_runway_actual_time]) AS ended,
        unnest([arrival_stand_actual_time, NULL, departure_runway_actual_time, NULL]) AS gone
    FROM latest_flight_rows
), landings AS (
    SELECT gufi, airport_icao, arrival_runway_actual_time AS landing
    FROM latest_flight_rows JOIN airports ON arrival_aerodrome_icao_name = airport_icao
    WHERE arrival_runway_actual_time IS NOT NULL
)
SELECT
    a.gufi, a.airport_icao,
    count(*) FILTER (phase = 1) AS arr_runway_ama_count,
    count(*) FILTER (phase = 2) AS ama_gate_count,
    count(*) FILTER (phase = 3) AS dep_stand_ama_count,
    count(*) FILTER (phase = 4) AS dep_ama_runway_count,
    count(phase) AS total_flights_on_surface
FROM landings a
LEFT JOIN phases p
  ON p.airport_icao = a.airport_icao AND p.gufi <> a.gufi AND began <= landing
 AND landing < coalesce(ended, least(gone, began + INTERVAL 30 MINUTE))
GROUP BY ALL
