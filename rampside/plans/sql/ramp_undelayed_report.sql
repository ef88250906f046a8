-- The ramp lookup against the undelayed times.
-- uses: lookup_scores
SELECT
    airport_icao,
    'undelayed_' || unnest(['tilted_loss', 'fraction_less_than_actual']) || '_test' AS metric_name,
    unnest([avg(greatest(0.2 * e, -0.8 * e)), avg((e > 0)::INTEGER)]) AS metric_value,
    count(*) AS evaluated_rows
FROM (SELECT *, undelayed - predicted AS e FROM lookup_scores)
WHERE leg = 'ramp' AND split_group = 'test' AND NOT missing_core_features AND e IS NOT NULL
GROUP BY airport_icao
