-- The table of both in-traffic models.
-- uses: split_flights, surface_counts, gate_occupancy, airline_estimate, scheduled_estimate
SELECT
    airport_icao, gufi, arrival_runway_actual, r.arrival_stand_actual, carrier, aircraft_type,
    r.arrival_runway_actual_time, actual_arrival_ramp_taxi_time, actual_arrival_ama_taxi_time,
    actual_arrival_total_taxi_time,
    arr_runway_ama_count, ama_gate_count, dep_stand_ama_count, dep_ama_runway_count,
    total_flights_on_surface, gate_occupied_at_landing_proxy,
    arrival_runway_airline_time_at_landing, arrival_stand_airline_time_at_landing,
    airline_taxi_seconds, airline_on_time, airline_in_time, scheduled_taxi_seconds, split_group
FROM split_flights r
JOIN surface_counts USING (airport_icao, gufi)
JOIN gate_occupancy USING (airport_icao, gufi)
LEFT JOIN airline_estimate USING (airport_icao, gufi)
LEFT JOIN scheduled_estimate USING (airport_icao, gufi)
WHERE r.arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL
  AND carrier IS NOT NULL AND aircraft_type IS NOT NULL
  AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ramp_taxi_time > 0
