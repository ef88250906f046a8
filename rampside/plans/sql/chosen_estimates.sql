-- The error of each arrival's scheduled estimate and of its last one before landing.
-- uses: recorded_arrivals
WITH pairs AS (
    SELECT
        *,
        (date_diff('us', landing, parking)
            - date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time)) / 1e6 AS e
    FROM recorded_arrivals
    JOIN airline_messages USING (gufi)
), chosen AS (
    SELECT airport_icao, 'at_landing' AS predictor, total, e
    FROM pairs
    WHERE record_timestamp < landing
    QUALIFY row_number() OVER (
        PARTITION BY gufi ORDER BY record_timestamp DESC, message_id DESC) = 1
    UNION ALL
    SELECT airport_icao, 'scheduled', total, e
    FROM pairs
    WHERE source_timestamp IS NOT NULL AND arrival_stand_airline_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY source_timestamp, message_id) = 1
)
FROM chosen WHERE e IS NOT NULL
