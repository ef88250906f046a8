-- The movement-area lookup on both splits and its baseline on the test rows.
-- uses: ama_lookup_figures
FROM ama_lookup_figures WHERE NOT starts_with(metric_name, 'undelayed_')
