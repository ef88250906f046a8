-- The movement-area lookup against the undelayed times.
-- uses: ama_lookup_figures
FROM ama_lookup_figures WHERE starts_with(metric_name, 'undelayed_')
