-- Mean and free-flow ramp time per runway, with each airport's defaults.
-- uses: ramp_arrivals
SELECT
    airport_icao, runway AS arrival_runway_actual, count(*) AS training_rows,
    avg(ramp) AS mean_ramp, quantile_cont(ramp, 0.2) AS quantile_ramp,
    median(mean_ramp) OVER (PARTITION BY airport_icao) AS default_mean,
    median(quantile_ramp) OVER (PARTITION BY airport_icao) AS default_quantile
FROM ramp_arrivals
WHERE is_training AND runway IS NOT NULL
GROUP BY airport_icao, runway
