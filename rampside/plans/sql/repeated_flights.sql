-- Flights loaded more than once, and how their rows differ.
WITH different AS (
    SELECT gufi, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * EXCLUDE row_id FROM flights)
    GROUP BY ALL
)
SELECT
    gufi, count(*) AS versions, min(row_id) AS kept_row_id, distinct_versions,
    count(DISTINCT nullif(arrival_stand_actual, '')) > 1 AS stand_differs,
    count(DISTINCT nullif(arrival_runway_actual, '')) > 1 AS runway_differs,
    arg_min(arrival_runway_actual_time IS NULL, row_id) AND count(arrival_runway_actual_time) > 0
        OR arg_min(arrival_movement_area_actual_time IS NULL, row_id)
            AND count(arrival_movement_area_actual_time) > 0
        OR arg_min(arrival_stand_actual_time IS NULL, row_id)
            AND count(arrival_stand_actual_time) > 0 AS later_fills_time
FROM flights
JOIN different USING (gufi)
GROUP BY ALL
HAVING count(*) > 1
