-- Both free-flow legs scored by a guarded lookup on runway and terminal.
-- uses: unimpeded_ramp_table, unimpeded_ama_table
WITH legs AS (
    SELECT 'ramp' AS leg, airport_icao, gufi, split_group, arrival_runway_actual AS runway,
           arrival_stand_actual AS stand, actual_arrival_ramp_taxi_time AS actual,
           undelayed_arrival_ramp_transit_time AS undelayed, NULL::BOOLEAN AS unimpeded_ama
    FROM unimpeded_ramp_table
    UNION ALL
    SELECT 'ama', airport_icao, gufi, split_group, arrival_runway_actual, arrival_stand_actual,
           actual_arrival_ama_taxi_time, undelayed_arrival_ama_transit_time, unimpeded_ama
    FROM unimpeded_ama_table
), placed AS (
    SELECT *, coalesce(nullif(regexp_extract(stand, '^[A-Za-z]+'), ''), stand[1]) AS terminal
    FROM legs
), fit_rows AS (
    FROM placed WHERE split_group = 'train' AND unimpeded_ama IS NOT FALSE
), cells AS (
    SELECT leg, airport_icao, runway, terminal,
           if(leg = 'ramp', quantile_cont(actual, 0.2), median(actual)) AS looked_up
    FROM fit_rows GROUP BY leg, airport_icao, runway, terminal
), fallbacks AS (
    SELECT leg, airport_icao,
           if(leg = 'ramp', quantile_cont(actual, 0.2), median(actual)) AS fallback
    FROM fit_rows GROUP BY leg, airport_icao
), runways AS (
    SELECT leg, airport_icao, runway, quantile_cont(actual, 0.2) AS baseline
    FROM placed WHERE split_group = 'train' GROUP BY ALL
), defaults AS (
    SELECT leg, airport_icao, median(baseline) AS default_baseline FROM runways GROUP BY ALL
), guarded AS (
    SELECT *, baseline IS NULL OR list_contains(excluded_runways, runway) IS TRUE AS flagged
    FROM placed
    JOIN airports USING (airport_icao)
    JOIN fallbacks USING (leg, airport_icao)
    JOIN defaults USING (leg, airport_icao)
    LEFT JOIN runways USING (leg, airport_icao, runway)
    LEFT JOIN cells USING (leg, airport_icao, runway, terminal)
)
SELECT
    leg, airport_icao, gufi, split_group, actual, undelayed, unimpeded_ama,
    round_even(round(if(flagged, fallback, coalesce(looked_up, fallback)), 6), 0) AS predicted,
    round(coalesce(baseline, default_baseline), 6) AS predicted_baseline,
    flagged AS missing_core_features
FROM guarded
