-- The percentage of estimates at landing within each threshold of the truth.
-- uses: chosen_estimates
SELECT
    airport_icao, threshold_seconds, count(*) AS arrivals,
    100 * avg((abs(e) < threshold_seconds)::INTEGER) AS percent_within
FROM (SELECT *, unnest(range(30, 301, 30))::INTEGER AS threshold_seconds FROM chosen_estimates)
WHERE predictor = 'at_landing'
GROUP BY ALL
