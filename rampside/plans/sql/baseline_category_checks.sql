-- The unknown-category and exclusion checks on a mean by runway and carrier.
-- uses: ramp_arrivals
WITH fitted AS (
    SELECT airport_icao, runway, carrier, avg(ramp) AS own
    FROM ramp_arrivals WHERE is_training AND runway IS NOT NULL GROUP BY ALL
), trials AS (
    SELECT airport_icao, 'unknown_categories' AS check_name, runway AS runway_a,
           'unknown_category' AS carrier_a, runway AS runway_b, NULL AS carrier_b
    FROM ramp_arrivals
    UNION ALL
    SELECT airport_icao, 'excluded_categories', unnest(list_distinct(excluded_runways)),
           carrier, 'unknown_category', carrier
    FROM ramp_arrivals
), answered AS (
    SELECT t.airport_icao, check_name,
           coalesce(a.own, fallback) AS x, coalesce(b.own, fallback) AS y
    FROM trials t
    JOIN (SELECT airport_icao, median(own) AS fallback FROM fitted GROUP BY ALL)
        USING (airport_icao)
    LEFT JOIN fitted a ON a.airport_icao = t.airport_icao AND a.runway = runway_a
                      AND a.carrier IS NOT DISTINCT FROM carrier_a
    LEFT JOIN fitted b ON b.airport_icao = t.airport_icao AND b.runway = runway_b
                      AND b.carrier IS NOT DISTINCT FROM carrier_b
)
SELECT
    airport_icao, check_name, count(*) AS trials,
    count(*) FILTER (abs(x - y) <= 0.01 * greatest(x, y)) AS passed,
    passed / count(*) AS fraction_passed
FROM answered
GROUP BY airport_icao, check_name
