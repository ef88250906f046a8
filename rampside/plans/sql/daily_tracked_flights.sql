-- The exact number of arrivals with a surface speed, per airport and day.
-- uses: speeds_after_landing
SELECT airport_icao, report_time::DATE AS report_date, count(DISTINCT gufi) AS tracked_flights
FROM speeds_after_landing
GROUP BY ALL
