-- Whether a departure planned for the next 30 minutes, or overdue, is still at the arrival's stand.
-- uses: latest_flight_rows
WITH stands AS (
    SELECT
        *,
        nullif(coalesce(arrival_stand_actual, arrival_stand_user, arrival_stand_airline), '')
            AS stand_in,
        nullif(coalesce(departure_stand_actual, departure_stand_user, departure_stand_airline), '')
            AS stand_out
    FROM latest_flight_rows
)
SELECT
    gufi, airport_icao,
    EXISTS (
        FROM stands d
        WHERE d.departure_aerodrome_icao_name = airport_icao
          AND d.gufi <> a.gufi AND d.stand_out = a.stand_in
          AND d.departure_stand_initial_time <= a.arrival_runway_actual_time + INTERVAL 30 MINUTE
          AND a.arrival_runway_actual_time < coalesce(d.departure_stand_actual_time,
                  d.departure_stand_airline_time, d.departure_stand_initial_time)
    ) AS gate_occupied_at_landing_proxy
FROM stands a
JOIN airports ON arrival_aerodrome_icao_name = airport_icao
WHERE arrival_runway_actual_time IS NOT NULL
