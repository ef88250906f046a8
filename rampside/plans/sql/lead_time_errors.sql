-- The error of the estimate known at several moments before landing.
-- uses: recorded_arrivals
WITH probes AS (
    SELECT *, unnest([0, 15, 60, 180, 720]) AS lead_minutes
    FROM recorded_arrivals
    WHERE total IS NOT NULL
), known AS (
    SELECT
        airport_icao, lead_minutes,
        date_diff('us', parking, arrival_stand_airline_time) / 1e6 AS parking_error,
        date_diff('us', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6 - total
            AS taxi_error
    FROM probes p
    LEFT JOIN airline_messages m
      ON m.gufi = p.gufi AND record_timestamp < landing - to_minutes(lead_minutes)
    QUALIFY row_number() OVER (
        PARTITION BY p.gufi, lead_minutes ORDER BY record_timestamp DESC, message_id DESC) = 1
)
SELECT
    airport_icao, lead_minutes, count(*) AS arrivals, count(taxi_error) AS with_estimate,
    avg(abs(parking_error)) FILTER (taxi_error IS NOT NULL) AS parking_mae,
    avg(abs(taxi_error)) AS taxi_mae
FROM known
GROUP BY ALL
