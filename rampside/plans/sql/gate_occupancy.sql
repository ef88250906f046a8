-- Whether another flight left the arrival's stand within 30 minutes after its landing.
-- uses: reconciled_flights
SELECT
    airport_icao, gufi, arrival_stand_actual, arrival_runway_actual_time,
    EXISTS (
        FROM reconciled_flights d
        WHERE d.isdeparture AND d.airport_icao = a.airport_icao AND d.gufi <> a.gufi
          AND d.departure_stand_actual = a.arrival_stand_actual
          AND d.departure_stand_actual_time > a.arrival_runway_actual_time
          AND d.departure_stand_actual_time <= a.arrival_runway_actual_time + INTERVAL 30 MINUTE
    ) AS gate_occupied_at_landing_proxy
FROM reconciled_flights a
WHERE isarrival
