-- Taxi time above each runway's free flow, per airport and day.
-- uses: ramp_arrivals
WITH excess AS (
    SELECT
        airport_icao, landing::DATE AS landing_date,
        greatest(ama - round(quantile_cont(ama, 0.2) OVER by_runway, 6), 0) AS in_ama,
        greatest(ramp - round(quantile_cont(ramp, 0.2) OVER by_runway, 6), 0) AS on_ramp
    FROM ramp_arrivals
    WHERE runway IS NOT NULL AND ama > 0
    WINDOW by_runway AS (PARTITION BY airport_icao, runway)
)
SELECT
    airport_icao, landing_date, count(*) AS arrivals,
    sum(in_ama) AS excess_ama_seconds, sum(on_ramp) AS excess_ramp_seconds,
    avg(in_ama + on_ramp) AS mean_excess_seconds
FROM excess
GROUP BY ALL
