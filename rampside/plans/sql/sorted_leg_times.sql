-- All times of each runway and leg in order, which bound the estimated quantiles.
-- uses: recorded_arrivals
SELECT airport_icao, runway AS arrival_runway_actual, leg, list(taken ORDER BY taken) AS ordered
FROM (UNPIVOT recorded_arrivals ON ama, ramp INTO NAME leg VALUE taken)
WHERE runway IS NOT NULL AND taken > 0
GROUP BY ALL
