-- Every pair of a flights row parked in the window and a report after that row's landing.
SELECT airport_icao, p.*
FROM flights f
JOIN airports ON arrival_aerodrome_icao_name = airport_icao
JOIN positions p ON p.gufi = f.gufi
WHERE arrival_stand_actual_time BETWEEN start_time AND end_time
  AND report_time > arrival_runway_actual_time
  AND report_time > start_time - INTERVAL 1 HOUR
  AND report_time < end_time + INTERVAL 1 HOUR
