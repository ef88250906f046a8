-- Range, scale and validity of each carrier's estimates.
-- uses: first_flight_rows
WITH estimates AS (
    SELECT DISTINCT
        message_id, gufi,
        date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) AS micros
    FROM airline_messages
)
SELECT
    carrier, count(*) AS predictions,
    count(*) FILTER (micros IS NULL) AS null_predictions,
    count(*) FILTER (micros < 0) AS negative_predictions,
    count(*) FILTER (micros % 1000000 <> 0) AS fractional_predictions,
    negative_predictions = 0 AS range_ok,
    fractional_predictions = 0 AS scale_ok,
    100 * count(micros) >= 99 * count(*) AS valid_ok
FROM estimates
JOIN first_flight_rows USING (gufi)
WHERE carrier <> ''
GROUP BY carrier
