-- Reconciled flights with undelayed times and a split.
-- uses: split_flights, undelayed_extract
SELECT
    r.airport_icao, r.gufi, r.carrier, r.isarrival, r.isdeparture,
    r.arrival_runway_actual, r.arrival_stand_actual,
    r.arrival_runway_actual_time, r.arrival_movement_area_actual_time, r.arrival_stand_actual_time,
    r.actual_arrival_ramp_taxi_time, r.actual_arrival_ama_taxi_time,
    r.actual_arrival_total_taxi_time,
    u.gufi AS undelayed_gufi, undelayed_arrival_ramp_transit_time,
    undelayed_arrival_ama_transit_time, undelayed_arrival_total_transit_time, split_group
FROM split_flights r
JOIN flight_summary f ON f.airport_icao = r.airport_icao AND f.row_id = r.row_id
LEFT JOIN undelayed_extract u
  ON u.airport_icao = f.airport_icao
 AND u.acid IS NOT DISTINCT FROM f.acid
 AND u.isarrival = f.isarrival
 AND u.isdeparture = f.isdeparture
 AND u.departure_stand_initial_time IS NOT DISTINCT FROM f.departure_stand_initial_time
 AND u.arrival_aerodrome_icao_name IS NOT DISTINCT FROM f.arrival_aerodrome_icao_name
 AND u.departure_aerodrome_icao_name IS NOT DISTINCT FROM f.departure_aerodrome_icao_name
QUALIFY row_number() OVER (PARTITION BY r.airport_icao, r.gufi ORDER BY summary_id) = 1
