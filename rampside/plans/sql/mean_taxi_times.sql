-- The mean training times of each arrival's runway, and of its runway and stand.
-- uses: ramp_arrivals
SELECT
    gufi, airport_icao,
    coalesce(avg(ama) FILTER (is_training AND runway IS NOT NULL) OVER by_runway, 0)
        AS runway_mean_ama,
    coalesce(avg(ama) FILTER (is_training AND runway || stand IS NOT NULL) OVER by_stand, 0)
        AS stand_mean_ama,
    coalesce(avg(ramp) FILTER (is_training AND runway || stand IS NOT NULL) OVER by_stand, 0)
        AS stand_mean_ramp
FROM ramp_arrivals
WHERE ama > 0
WINDOW by_runway AS (PARTITION BY airport_icao, runway),
       by_stand AS (PARTITION BY airport_icao, runway, stand)
