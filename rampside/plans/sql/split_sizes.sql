-- Training and test rows of each modelling table.
-- uses: unimpeded_ramp_table, unimpeded_ama_table, impeded_table
WITH members AS (
    SELECT airport_icao, 'unimpeded_ramp' AS table_name, split_group FROM unimpeded_ramp_table
    UNION ALL SELECT airport_icao, 'unimpeded_ama', split_group FROM unimpeded_ama_table
    UNION ALL SELECT airport_icao, 'impeded', split_group FROM impeded_table
)
SELECT
    airport_icao, table_name, if(test_set_start_time IS NULL, 'random', 'time') AS split_method,
    count(*) FILTER (split_group = 'train') AS train_rows,
    count(*) FILTER (split_group = 'test') AS test_rows,
    avg((split_group = 'test')::INTEGER) AS test_share
FROM (SELECT *, unnest(['unimpeded_ramp', 'unimpeded_ama', 'impeded']) AS table_name FROM airports)
LEFT JOIN members USING (airport_icao, table_name)
GROUP BY ALL
