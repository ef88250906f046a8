-- The percentage errors of each carrier's estimates in order, which bound the estimated quantiles.
-- uses: recorded_arrivals
WITH errors AS (
    SELECT DISTINCT
        airport_icao, carrier, message_id,
        date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6 AS estimate,
        100 * abs(total - estimate) / total AS ape
    FROM recorded_arrivals
    JOIN airline_messages USING (gufi)
    WHERE carrier IS NOT NULL AND total > 0 AND record_timestamp < landing
)
SELECT airport_icao, carrier, list(ape ORDER BY ape) AS ordered
FROM errors
WHERE ape IS NOT NULL
GROUP BY ALL
