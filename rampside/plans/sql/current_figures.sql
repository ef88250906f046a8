-- Each logged figure's latest value that is not NaN.
SELECT run_id, metric_name, metric_value
FROM run_metrics
-- DuckDB folds isnan() to false here, trusting Parquet statistics that leave NaN out.
WHERE metric_value::VARCHAR NOT LIKE '%nan'
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric_name ORDER BY logged_time DESC, metric_value DESC) = 1
