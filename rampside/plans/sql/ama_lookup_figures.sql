-- The movement-area lookup against the actual and the undelayed times, and its baseline.
-- uses: lookup_scores
WITH pairs AS (
    SELECT airport_icao, split_group, unimpeded_ama AND NOT missing_core_features AS judged,
           unnest(['', 'baseline_', 'undelayed_']) AS prefix,
           unnest([actual, actual, undelayed]) AS truth,
           unnest([predicted, predicted_baseline, predicted]) AS prediction
    FROM lookup_scores
    WHERE leg = 'ama'
), errors AS (
    SELECT *, if(judged, truth - prediction, NULL) AS e, 100 * abs(e / nullif(truth, 0)) AS ape
    FROM pairs
    WHERE prefix = '' OR split_group = 'test'
), figures AS (
    SELECT
        airport_icao,
        prefix || unnest(['mean_absolute_error', 'mean_absolute_percentage_error', 'rmse',
                          'fraction_less_than_actual']) || '_' || split_group AS metric_name,
        unnest([avg(abs(e)), avg(ape), sqrt(avg(e * e)), avg(if(truth > prediction, 1, 0))])
            AS metric_value,
        unnest([count(e), count(ape), count(e), count(*)]) AS evaluated_rows
    FROM errors
    GROUP BY airport_icao, prefix, split_group
    HAVING count(truth) > 0
)
FROM figures WHERE evaluated_rows > 0
