-- The free-flow ramp baseline of all earlier months, tested on each month.
-- uses: ramp_arrivals
WITH dated AS (
    SELECT airport_icao, runway, ramp, date_trunc('month', landing)::DATE AS month_start
    FROM ramp_arrivals WHERE landing IS NOT NULL
), fitted AS (
    SELECT m.airport_icao, m.month_start, runway, quantile_cont(ramp, 0.2) AS own
    FROM (SELECT DISTINCT airport_icao, month_start FROM dated) m
    JOIN dated d ON d.airport_icao = m.airport_icao AND d.month_start < m.month_start
    WHERE runway IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, ramp - round(coalesce(own, fallback), 6) AS e
    FROM dated
    JOIN (SELECT airport_icao, month_start, median(own) AS fallback FROM fitted GROUP BY ALL)
        USING (airport_icao, month_start)
    LEFT JOIN fitted USING (airport_icao, month_start, runway)
)
SELECT
    airport_icao, month_start, count(*) AS test_rows, count(*) - count(own) AS default_rows,
    avg(greatest(0.2 * e, -0.8 * e)) AS tilted_loss,
    avg((e > 0)::INTEGER) AS fraction_less_than_actual
FROM scored
GROUP BY ALL
