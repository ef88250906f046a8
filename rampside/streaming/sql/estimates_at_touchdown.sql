-- Each arrival's last estimate recorded before it landed.
-- uses: recorded_arrivals
SELECT
    gufi, airport_icao, landing AS arrival_runway_actual_time, message_id,
    date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6
        AS airline_taxi_seconds,
    date_diff('us', record_timestamp, landing) / 1e6 AS estimate_age_seconds
FROM recorded_arrivals
JOIN airline_messages USING (gufi)
WHERE record_timestamp < landing
QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY record_timestamp DESC, message_id DESC) = 1
