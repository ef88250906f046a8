-- How well detections, undelayed times and speed reports cover the flights.
-- uses: common_table, unimpeded_ama_table
WITH covered AS (
    SELECT
        airport_icao, count(*) AS flight_count,
        100 * count(detection_id) / count(*) AS percent_detected,
        100 * count(undelayed_gufi) / count(*) AS percent_undelayed,
        count(*) FILTER (f.isarrival AND NOT r.isarrival) AS arrival_flags_cleared,
        count(*) FILTER (f.isdeparture AND NOT r.isdeparture) AS departure_flags_cleared
    FROM reconciled_flights r
    JOIN common_table USING (airport_icao, gufi)
    JOIN flight_summary f USING (airport_icao, row_id)
    GROUP BY ALL
), tracked AS (
    SELECT
        airport_icao, 100 * count(unimpeded_ama) / count(*) AS percent_with_speed,
        100 * avg(unimpeded_ama::INTEGER) AS percent_unimpeded
    FROM located_arrivals a
    LEFT JOIN unimpeded_ama_table USING (airport_icao, gufi)
    WHERE a.actual_arrival_ama_taxi_time > 0 AND a.actual_arrival_ama_taxi_time < 3600
    GROUP BY ALL
)
FROM covered LEFT JOIN tracked USING (airport_icao)
