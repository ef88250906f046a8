-- Each flight's first loaded row, resolved, and the number of its rows.
SELECT
    gufi, row_id, count(*) OVER (PARTITION BY gufi) AS versions, arrival_aerodrome_icao_name,
    nullif(coalesce(arrival_stand_actual, arrival_stand_user, arrival_stand_airline), '')
        AS arrival_stand_actual,
    nullif(coalesce(arrival_runway_actual, arrival_runway_user, arrival_runway_assigned,
                    arrival_runway_airline), '') AS arrival_runway_actual,
    date_diff('us', arrival_runway_actual_time, arrival_movement_area_actual_time) / 1e6
        AS actual_arrival_ama_taxi_time,
    date_diff('us', arrival_movement_area_actual_time, arrival_stand_actual_time) / 1e6
        AS actual_arrival_ramp_taxi_time
FROM flights
QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY row_id) = 1
