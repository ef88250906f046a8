-- Each arrival with every preparation rule that it fails.
-- uses: reconciled_flights
WITH tested AS (
    SELECT
        airport_icao, gufi, row_id,
        arrival_runway_actual_time IS NULL OR arrival_movement_area_actual_time IS NULL
            OR arrival_stand_actual_time IS NULL AS missing_time,
        arrival_stand_actual IS NULL AS missing_stand,
        arrival_runway_actual IS NULL AS missing_runway,
        carrier IS NULL AS missing_carrier,
        aircraft_type IS NULL AS missing_aircraft_type,
        coalesce(actual_arrival_ramp_taxi_time, 0) <= 0 AS bad_ramp_time,
        coalesce(actual_arrival_ama_taxi_time, 0) <= 0 AS bad_ama_time,
        actual_arrival_ama_taxi_time >= 3600 AS long_ama_time
    FROM reconciled_flights
    WHERE isarrival
)
SELECT airport_icao, gufi, reason, row_id
FROM tested UNPIVOT (failed FOR reason IN (COLUMNS(* EXCLUDE (airport_icao, gufi, row_id))))
WHERE failed
