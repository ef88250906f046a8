-- Each runway's free-flow ramp time and its loss on both splits.
-- uses: unimpeded_ramp_table
WITH fitted AS (
    SELECT airport_icao, arrival_runway_actual,
           quantile_cont(actual_arrival_ramp_taxi_time, 0.2) AS own
    FROM unimpeded_ramp_table WHERE split_group = 'train' GROUP BY ALL
), scored AS (
    SELECT *, round(coalesce(own, fallback), 6) AS unimpeded_ramp,
           actual_arrival_ramp_taxi_time - unimpeded_ramp AS e
    FROM unimpeded_ramp_table
    JOIN (SELECT airport_icao, median(own) AS fallback FROM fitted GROUP BY ALL)
        USING (airport_icao)
    LEFT JOIN fitted USING (airport_icao, arrival_runway_actual)
)
SELECT
    airport_icao, arrival_runway_actual, split_group, count(*) AS arrivals, unimpeded_ramp,
    own IS NULL AS used_default,
    avg(greatest(0.2 * e, -0.8 * e)) AS tilted_loss,
    avg((e > 0)::INTEGER) AS fraction_less_than_actual
FROM scored
GROUP BY ALL
