-- Recorded against detected arrival runways.
-- uses: reconciled_flights
SELECT
    airport_icao,
    coalesce(f.arrival_runway_actual, '') AS recorded_runway,
    r.arrival_runway_actual AS detected_runway,
    count(*) AS arrivals,
    count(*) FILTER (f.arrival_runway_actual_time <> r.arrival_runway_actual_time)
        AS landings_moved,
    avg(abs(date_diff('us', f.arrival_runway_actual_time, r.arrival_runway_actual_time)) / 1e6)
        AS mean_shift_seconds
FROM reconciled_flights r
JOIN flight_summary f USING (airport_icao, row_id)
WHERE detection_id IS NOT NULL AND f.isarrival
GROUP BY ALL
