-- The rows before and after each filter of each preparation.
-- uses: reconciled_flights, speed_fraction
WITH tested AS (
    SELECT
        airport_icao,
        isarrival AS arrivals,
        arrivals AND arrival_runway_actual_time IS NOT NULL
            AND arrival_movement_area_actual_time IS NOT NULL
            AND arrival_stand_actual_time IS NOT NULL AS times,
        times AND arrival_stand_actual IS NOT NULL AS stand,
        stand AND arrival_runway_actual IS NOT NULL AS runway,
        runway AND actual_arrival_ramp_taxi_time > 0 AS ramp_time,
        runway AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ama_taxi_time < 3600
            AS ama_time,
        ama_time AND fraction_speed_gte_threshold IS NOT NULL AS speed,
        arrivals AND arrival_stand_actual || arrival_runway_actual || carrier || aircraft_type
            IS NOT NULL AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ramp_taxi_time > 0
            AS complete
    FROM reconciled_flights
    LEFT JOIN speed_fraction USING (airport_icao, gufi)
), survivors AS (
    SELECT airport_icao, step_name, count(*) FILTER (passed) AS rows_out
    FROM tested UNPIVOT INCLUDE NULLS (passed FOR step_name IN (COLUMNS(* EXCLUDE airport_icao)))
    GROUP BY ALL
), steps AS (
    SELECT job_name, generate_subscripts(filters, 1)::INTEGER AS step_number,
           unnest(filters) AS step_name
    FROM (VALUES
        ('unimpeded_ramp', ['arrivals', 'times', 'stand', 'runway', 'ramp_time']),
        ('unimpeded_ama', ['arrivals', 'times', 'stand', 'runway', 'ama_time', 'speed']),
        ('impeded', ['arrivals', 'complete'])
    ) AS jobs (job_name, filters)
)
SELECT
    airport_icao, job_name, step_number, step_name,
    lag(rows_out, 1, everything) OVER (PARTITION BY airport_icao, job_name ORDER BY step_number)
        AS rows_in,
    rows_out,
    100 * rows_out / nullif(rows_in, 0) AS percent_kept
FROM survivors
JOIN steps USING (step_name)
JOIN (SELECT airport_icao, count(*) AS everything FROM tested GROUP BY ALL) USING (airport_icao)
