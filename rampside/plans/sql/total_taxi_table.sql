-- Arrivals with a plausible whole taxi time.
-- uses: located_arrivals, speed_fraction
SELECT
    airport_icao, gufi, a.arrival_runway_actual, a.arrival_stand_actual,
    a.actual_arrival_ramp_taxi_time, a.actual_arrival_ama_taxi_time,
    a.actual_arrival_total_taxi_time,
    arrival_stand_actual_time_orig IS NULL AS parking_from_airline, fraction_speed_gte_threshold
FROM located_arrivals a
JOIN reconciled_flights USING (airport_icao, gufi)
LEFT JOIN speed_fraction USING (airport_icao, gufi)
WHERE a.actual_arrival_total_taxi_time > 0 AND a.actual_arrival_total_taxi_time < 3600
