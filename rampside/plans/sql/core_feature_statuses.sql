-- Whether each arrival's runway and stand are missing, excluded, unknown or fine.
-- uses: ramp_arrivals
WITH judged AS (
    SELECT
        gufi, airport_icao,
        CASE WHEN runway IS NULL THEN 'missing'
             WHEN list_contains(excluded_runways, runway) THEN 'excluded'
             WHEN bool_or(is_training) OVER (PARTITION BY airport_icao, runway) THEN 'ok'
             ELSE 'unknown' END AS runway_status,
        CASE WHEN stand IS NULL THEN 'missing'
             WHEN bool_or(is_training) OVER (PARTITION BY airport_icao, stand) THEN 'ok'
             ELSE 'unknown' END AS stand_status
    FROM ramp_arrivals
)
SELECT
    *,
    runway_status <> 'ok' OR stand_status = 'missing' AS flagged_unimpeded,
    runway_status <> 'ok' OR stand_status <> 'ok' AS flagged_impeded
FROM judged
