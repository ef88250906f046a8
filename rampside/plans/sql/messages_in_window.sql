-- Every pair of a flights row landing in the window and a message sent from a day before it.
SELECT airport_icao, start_time, end_time, row_id, arrival_runway_actual_time, m.*
FROM flights f
JOIN airports ON arrival_aerodrome_icao_name = airport_icao
JOIN airline_messages m ON m.gufi = f.gufi
WHERE arrival_runway_actual_time BETWEEN start_time AND end_time
  AND source_timestamp BETWEEN start_time - INTERVAL 1 DAY AND end_time
