-- The last estimate recorded before each landing.
-- uses: messages_in_window
SELECT
    airport_icao, gufi, message_id, arrival_runway_actual_time, source_timestamp,
    arrival_runway_airline_time AS arrival_runway_airline_time_at_landing,
    arrival_stand_airline_time AS arrival_stand_airline_time_at_landing,
    date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6
        AS airline_taxi_seconds
FROM messages_in_window
WHERE record_timestamp < arrival_runway_actual_time
QUALIFY row_number() OVER (
    PARTITION BY airport_icao, gufi ORDER BY record_timestamp DESC, message_id DESC, row_id) = 1
