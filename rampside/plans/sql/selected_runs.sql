-- The run to validate for each airport and model.
-- uses: current_figures
WITH models AS (
    SELECT *, unnest(['unimpeded_ramp', 'unimpeded_ama', 'impeded_ramp', 'impeded_ama']) AS model
    FROM airports
), requests AS (
    SELECT
        airport_icao, model AS model_name,
        list_filter(pinned_runs, lambda p: p.model_name = model)[1] AS pin,
        CASE WHEN pin IS NOT NULL THEN 'pinned'
             WHEN validate_default IN ('most_recent', 'best') THEN validate_default
             ELSE 'invalid' END AS selection_rule
    FROM models
), candidates AS (
    SELECT
        airport_icao, model_name,
        first(r.run_id ORDER BY registered_time DESC, r.run_id)
            FILTER (registered_time IS NOT NULL) AS most_recent,
        first(r.run_id ORDER BY metric_value, r.run_id) FILTER (metric_value IS NOT NULL) AS best
    FROM model_runs r
    LEFT JOIN current_figures f
      ON f.run_id = r.run_id
     AND metric_name = if(model_name = 'unimpeded_ramp', 'tilted_loss_test', 'rmse_test')
    WHERE run_status = 'FINISHED'
    GROUP BY ALL
), chosen AS (
    SELECT
        airport_icao, model_name, selection_rule,
        CASE selection_rule
            WHEN 'pinned' THEN (SELECT r.run_id FROM model_runs r WHERE r.run_id = pin.run_id)
            WHEN 'most_recent' THEN most_recent
            WHEN 'best' THEN best END AS run_id
    FROM requests
    LEFT JOIN candidates USING (airport_icao, model_name)
)
SELECT *, if(run_id IS NULL, 'error', 'ok') AS outcome FROM chosen
