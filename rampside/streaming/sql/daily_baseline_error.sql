-- The error of the mean ramp time per runway, by airport and day.
WITH usable AS (
    SELECT
        airport_icao, nullif(arrival_runway_actual, '') AS runway,
        arrival_runway_actual_time AS landing, landing BETWEEN start_time AND end_time AS fits,
        date_diff('us', arrival_movement_area_actual_time, arrival_stand_actual_time) / 1e6 AS ramp
    FROM flights
    JOIN airports ON arrival_aerodrome_icao_name = airport_icao
    WHERE landing IS NOT NULL AND ramp > 0
), fitted AS (
    SELECT airport_icao, runway, avg(ramp) AS own
    FROM usable WHERE fits AND runway IS NOT NULL GROUP BY ALL
)
SELECT
    airport_icao, landing::DATE AS landing_date,
    count(*) AS scored_rows, count(*) - count(own) AS default_rows,
    avg(abs(ramp - coalesce(own, fallback))) AS mae,
    sqrt(avg((ramp - coalesce(own, fallback)) ** 2)) AS rmse
FROM usable
JOIN (SELECT airport_icao, median(own) AS fallback FROM fitted GROUP BY ALL) USING (airport_icao)
LEFT JOIN fitted USING (airport_icao, runway)
GROUP BY ALL
