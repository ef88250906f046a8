-- Each airport's detected takeoffs and landings in its window.
SELECT
    airport_icao, detection_id, gufi,
    nullif(arrival_runway_actual, '') AS arrival_runway_actual,
    nullif(departure_runway_actual, '') AS departure_runway_actual,
    arrival_runway_actual_time, departure_runway_actual_time
FROM runway_detections
JOIN airports
  ON (departure_aerodrome_iata_name = substr(airport_icao, 2, 3)
      AND departure_runway_actual_time BETWEEN start_time AND end_time)
  OR (arrival_aerodrome_iata_name = substr(airport_icao, 2, 3)
      AND arrival_runway_actual_time BETWEEN start_time AND end_time
      AND points_on_runway = surface_surveillance_available)
