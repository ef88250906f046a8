-- The earlier surface system's rows that took off or parked in their airport's window.
SELECT u.*
FROM undelayed_times u
JOIN airports USING (airport_icao)
WHERE (isdeparture AND departure_runway_actual_time BETWEEN start_time AND end_time)
   OR (isarrival AND arrival_stand_actual_time BETWEEN start_time AND end_time)
