-- Reconciled flights with their train or test label.
-- uses: reconciled_flights
SELECT
    r.*,
    if(CASE WHEN test_set_start_time IS NULL
            THEN ('0x' || md5('1234:' || gufi)[1:8])::BIGINT / 4294967296 < 0.2
            ELSE arrival_runway_actual_time >= test_set_start_time
       END, 'test', 'train') AS split_group
FROM reconciled_flights r
JOIN airports USING (airport_icao)
