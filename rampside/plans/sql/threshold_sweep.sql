-- The unimpeded arrivals under each speed threshold and required share.
-- uses: speeds_after_landing
WITH counted AS (
    SELECT airport_icao, gufi, ama, threshold_knots,
           count(*) AS reports, count(*) FILTER (knots >= threshold_knots) AS fast
    FROM (SELECT *, unnest([2, 4, 6, 8]) AS threshold_knots FROM speeds_after_landing)
    WHERE ama > 0 AND ama < 3600
    GROUP BY ALL
)
SELECT
    airport_icao, threshold_knots, min_percent, count(*) AS tracked_arrivals,
    count(*) FILTER (100 * fast >= min_percent * reports) AS unimpeded_arrivals,
    avg(ama) FILTER (100 * fast >= min_percent * reports) AS mean_unimpeded_ama
FROM (SELECT *, unnest([80, 90, 100]) AS min_percent FROM counted)
GROUP BY ALL
