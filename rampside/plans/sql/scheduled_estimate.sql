-- Each arrival's first usable estimate.
-- uses: messages_in_window
SELECT
    airport_icao, gufi, message_id, nullif(message_type, '') AS message_type, source_timestamp,
    arrival_runway_airline_time AS airline_on_time,
    arrival_stand_airline_time AS airline_in_time,
    date_diff('us', airline_on_time, airline_in_time) / 1e6 AS scheduled_taxi_seconds
FROM messages_in_window
WHERE airline_on_time BETWEEN start_time AND end_time AND airline_in_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY airport_icao, gufi ORDER BY source_timestamp, message_id) = 1
