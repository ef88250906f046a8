-- Every arrival with the free-flow ramp time of its runway and stand.
-- uses: ramp_arrivals
WITH fitted AS (
    SELECT airport_icao, runway, stand, quantile_cont(ramp, 0.2) AS own
    FROM ramp_arrivals
    WHERE is_training AND runway IS NOT NULL AND stand IS NOT NULL
    GROUP BY ALL
), defaults AS (
    SELECT airport_icao, median(own) AS fallback FROM fitted GROUP BY ALL
)
SELECT
    gufi, airport_icao, is_training, ramp,
    coalesce(own, fallback) AS predicted_baseline, own IS NULL AS used_default
FROM ramp_arrivals
LEFT JOIN fitted USING (airport_icao, runway, stand)
LEFT JOIN defaults USING (airport_icao)
