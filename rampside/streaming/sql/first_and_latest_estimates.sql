-- Each flight's latest recorded message and its first sent usable one.
WITH latest AS (
    SELECT DISTINCT ON (gufi)
        gufi, message_id AS latest_message_id, record_timestamp AS latest_record_timestamp,
        arrival_runway_airline_time AS latest_on_time, arrival_stand_airline_time AS latest_in_time
    FROM airline_messages
    ORDER BY gufi, record_timestamp DESC NULLS LAST, message_id DESC
), earliest AS (
    SELECT DISTINCT ON (gufi)
        gufi, message_id AS first_message_id,
        date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6
            AS scheduled_taxi_seconds
    FROM airline_messages
    WHERE source_timestamp IS NOT NULL AND arrival_stand_airline_time IS NOT NULL
    ORDER BY gufi, source_timestamp, message_id
)
FROM latest LEFT JOIN earliest USING (gufi)
