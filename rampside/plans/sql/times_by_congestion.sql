-- Both legs by traffic band and stand state.
-- uses: impeded_table
SELECT
    airport_icao, total_flights_on_surface // 5 * 5 AS traffic_band, gate_occupied_at_landing_proxy,
    count(*) AS arrivals,
    avg(actual_arrival_ama_taxi_time) AS mean_ama,
    avg(actual_arrival_ramp_taxi_time) AS mean_ramp,
    median(actual_arrival_ama_taxi_time) AS median_ama,
    median(actual_arrival_ramp_taxi_time) AS median_ramp
FROM impeded_table
GROUP BY ALL
