-- The surface speeds of each airport and day in order, which bound the estimated quantiles.
-- uses: speeds_after_landing
SELECT airport_icao, report_time::DATE AS report_date, list(knots ORDER BY knots) AS ordered
FROM speeds_after_landing
GROUP BY ALL
