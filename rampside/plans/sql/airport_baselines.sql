-- Mean, free-flow and median time per airport and leg.
-- uses: recorded_arrivals
SELECT
    airport_icao, leg, count(*) AS training_rows, avg(taken) AS mean_seconds,
    quantile_cont(taken, 0.2) AS quantile_seconds, median(taken) AS median_seconds
FROM (UNPIVOT recorded_arrivals ON ama, ramp INTO NAME leg VALUE taken)
WHERE is_training AND taken > 0
GROUP BY ALL
