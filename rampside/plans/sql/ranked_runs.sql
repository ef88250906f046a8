-- Finished runs ranked by each test error.
-- uses: current_figures
WITH finished AS (
    SELECT *, unnest(['tilted_loss', 'mean_absolute_error', 'mean_absolute_percentage_error',
                      'rmse']) AS metric
    FROM model_runs
    WHERE run_status = 'FINISHED' AND airport_icao IS NOT NULL
)
SELECT
    r.run_id, metric, airport_icao, model_name,
    list_filter(params, lambda p: p.param_name = 'n_estimators')[1].param_value AS n_estimators,
    train.metric_value AS train_value,
    test.metric_value AS test_value,
    base.metric_value AS baseline_value,
    test_value < baseline_value AS beats_baseline,
    rank() OVER (PARTITION BY airport_icao, model_name, metric ORDER BY test_value) AS test_rank
FROM finished r
JOIN current_figures test ON test.run_id = r.run_id AND test.metric_name = metric || '_test'
LEFT JOIN current_figures train
  ON train.run_id = r.run_id AND train.metric_name = metric || '_train'
LEFT JOIN current_figures base
  ON base.run_id = r.run_id AND base.metric_name = 'baseline_' || metric || '_test'
