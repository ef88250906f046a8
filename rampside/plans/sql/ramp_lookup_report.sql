-- The ramp lookup on both splits and its baseline on the test rows.
-- uses: lookup_scores
WITH errors AS (
    SELECT airport_icao, split_group, unnest(['', 'baseline_']) AS prefix,
           actual - unnest([predicted, predicted_baseline]) AS e
    FROM lookup_scores
    WHERE leg = 'ramp' AND NOT missing_core_features
)
SELECT
    airport_icao,
    prefix || unnest(['tilted_loss', 'fraction_less_than_actual']) || '_' || split_group
        AS metric_name,
    unnest([avg(greatest(0.2 * e, -0.8 * e)), avg((e > 0)::INTEGER)]) AS metric_value,
    count(*) AS evaluated_rows
FROM errors
WHERE prefix = '' OR split_group = 'test'
GROUP BY airport_icao, prefix, split_group
