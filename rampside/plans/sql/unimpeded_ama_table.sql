-- The table of the free-flow movement-area model.
-- uses: located_arrivals, speed_fraction
SELECT
    airport_icao, gufi, arrival_runway_actual, arrival_stand_actual, carrier,
    arrival_runway_actual_time, actual_arrival_ama_taxi_time, undelayed_arrival_ama_transit_time,
    fraction_speed_gte_threshold, fraction_speed_gte_threshold >= 1 AS unimpeded_ama, split_group
FROM located_arrivals
JOIN speed_fraction USING (airport_icao, gufi)
WHERE actual_arrival_ama_taxi_time > 0 AND actual_arrival_ama_taxi_time < 3600
  AND fraction_speed_gte_threshold IS NOT NULL
