-- The table of the free-flow ramp model.
-- uses: located_arrivals
SELECT
    airport_icao, gufi, arrival_runway_actual, arrival_stand_actual, carrier,
    arrival_runway_actual_time, actual_arrival_ramp_taxi_time,
    undelayed_arrival_ramp_transit_time, split_group
FROM located_arrivals
WHERE actual_arrival_ramp_taxi_time > 0
