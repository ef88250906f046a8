-- The non-zero cells of the in-traffic movement-area model's feature matrix.
-- uses: impeded_table
WITH described AS (
    SELECT
        *, split_group = 'train' AS is_training,
        arrival_runway_actual AS runway, arrival_stand_actual AS stand,
        coalesce(nullif(regexp_extract(stand, '^[A-Za-z]+'), ''), stand[1]) AS terminal
    FROM impeded_table
    LEFT JOIN aircraft_classes USING (aircraft_type)
), numbers AS (
    SELECT
        airport_icao, gufi,
        COLUMNS('_count$|^total_flights_on_surface$|_proxy$')::DOUBLE,
        avg(actual_arrival_ama_taxi_time) FILTER (is_training)
            OVER (PARTITION BY airport_icao, runway) AS runway_mean_ama,
        avg(actual_arrival_ama_taxi_time) FILTER (is_training)
            OVER (PARTITION BY airport_icao, runway, stand) AS stand_mean_ama
    FROM described
), indicators AS (
    SELECT
        airport_icao, gufi, is_training,
        unnest(['runway=' || runway, 'stand=' || stand, 'terminal=' || terminal,
                'carrier=' || carrier, 'class=' || coalesce(category, 'OTHER')]) AS feature_name
    FROM described
)
SELECT *
FROM (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (airport_icao, gufi))
    INTO NAME feature_name VALUE feature_value
)
WHERE feature_value <> 0
UNION ALL
SELECT airport_icao, gufi, feature_name, 1
FROM indicators
QUALIFY bool_or(is_training) OVER (PARTITION BY airport_icao, feature_name)
