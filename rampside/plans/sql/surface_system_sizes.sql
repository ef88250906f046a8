-- What the earlier surface system has for each airport.
SELECT
    airport_icao,
    count(summary_id) > 0 AS file_found,
    count(summary_id) AS loaded_rows,
    count(*) FILTER (isarrival) AS arrival_rows,
    count(*) FILTER (NOT isnan(undelayed_arrival_ramp_transit_time)) AS ramp_values,
    avg(undelayed_arrival_ramp_transit_time) FILTER (NOT isnan(undelayed_arrival_ramp_transit_time))
        AS mean_undelayed_ramp
FROM airports
LEFT JOIN undelayed_times USING (airport_icao)
GROUP BY ALL
