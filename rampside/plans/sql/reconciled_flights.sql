-- One clean row per airport and flight.
-- uses: flight_summary, runway_actuals
WITH corrected AS (
    SELECT
        f.*, d.detection_id,
        coalesce(d.arrival_runway_actual, f.arrival_runway_actual) AS runway_in,
        coalesce(d.departure_runway_actual, f.departure_runway_actual) AS runway_out,
        coalesce(d.arrival_runway_actual_time, f.arrival_runway_actual_time) AS landing,
        coalesce(d.departure_runway_actual_time, f.departure_runway_actual_time) AS takeoff,
        coalesce(arrival_stand_actual_time, arrival_stand_airline_time) AS parking,
        coalesce(departure_stand_actual_time, departure_stand_airline_time) AS pushback
    FROM flight_summary f
    LEFT JOIN runway_actuals d
      ON d.airport_icao = f.airport_icao AND d.gufi = f.gufi
     AND (d.arrival_runway_actual IS NOT NULL) = isarrival
     AND (d.departure_runway_actual IS NOT NULL) = isdeparture
    QUALIFY row_number() OVER (
        PARTITION BY f.airport_icao, f.gufi ORDER BY row_id, detection_id) = 1
)
SELECT
    airport_icao, gufi, row_id, detection_id, carrier, aircraft_type,
    isarrival AND coalesce(landing, arrival_movement_area_actual_time, parking) IS NOT NULL
        AS isarrival,
    isdeparture AND coalesce(takeoff, departure_movement_area_actual_time, pushback) IS NOT NULL
        AS isdeparture,
    runway_in AS arrival_runway_actual, arrival_stand_actual,
    runway_out AS departure_runway_actual, departure_stand_actual,
    landing AS arrival_runway_actual_time, arrival_movement_area_actual_time,
    parking AS arrival_stand_actual_time,
    takeoff AS departure_runway_actual_time, departure_movement_area_actual_time,
    pushback AS departure_stand_actual_time,
    c.arrival_stand_actual_time AS arrival_stand_actual_time_orig,
    c.departure_stand_actual_time AS departure_stand_actual_time_orig,
    actual_arrival_ramp_taxi_time,
    floor(date_diff('us', landing, arrival_movement_area_actual_time) / 1e6)
        AS actual_arrival_ama_taxi_time,
    date_diff('us', landing, parking) / 1e6 AS actual_arrival_total_taxi_time
FROM corrected c
