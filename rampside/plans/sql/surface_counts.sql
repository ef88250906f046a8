-- The other flights in each taxi phase at every landing, by comparing all pairs.
-- uses: reconciled_flights
WITH phases AS (
    SELECT airport_icao, gufi, 1 AS phase, arrival_runway_actual_time AS began,
           arrival_movement_area_actual_time AS ended
    FROM reconciled_flights WHERE isarrival
    UNION ALL
    SELECT airport_icao, gufi, 2, arrival_movement_area_actual_time, arrival_stand_actual_time
    FROM reconciled_flights WHERE isarrival
    UNION ALL
    SELECT airport_icao, gufi, 3, departure_stand_actual_time, departure_movement_area_actual_time
    FROM reconciled_flights WHERE isdeparture
    UNION ALL
    SELECT airport_icao, gufi, 4, departure_movement_area_actual_time, departure_runway_actual_time
    FROM reconciled_flights WHERE isdeparture
), met AS (
    SELECT a.airport_icao, a.gufi, arrival_runway_actual_time,
           if(arrival_runway_actual_time IS NULL, NULL, coalesce(phase, 0)) AS phase
    FROM (FROM reconciled_flights WHERE isarrival) a
    LEFT JOIN phases p
      ON p.airport_icao = a.airport_icao AND p.gufi <> a.gufi
     AND began <= arrival_runway_actual_time AND arrival_runway_actual_time < ended
)
SELECT
    airport_icao, gufi, arrival_runway_actual_time,
    sum(phase = 1)::BIGINT AS arr_runway_ama_count,
    sum(phase = 2)::BIGINT AS ama_gate_count,
    sum(phase = 3)::BIGINT AS dep_stand_ama_count,
    sum(phase = 4)::BIGINT AS dep_ama_runway_count,
    sum(phase > 0)::BIGINT AS total_flights_on_surface
FROM met
GROUP BY ALL
