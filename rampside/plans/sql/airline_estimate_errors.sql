-- All seven metrics of both airline estimates.
-- uses: chosen_estimates
SELECT
    airport_icao, predictor, count(*) AS arrivals,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    100 * avg(abs(e / nullif(total, 0))) AS mape,
    100 * median(abs(e / nullif(total, 0))) AS median_ape,
    100 * avg((abs(e) < 1)::INTEGER) AS percent_within_1,
    avg(greatest(0.2 * e, -0.8 * e)) AS tilted_loss,
    avg((e > 0)::INTEGER) AS fraction_less_than_actual
FROM chosen_estimates
GROUP BY ALL
