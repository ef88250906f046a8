-- Each airport's arrivals and departures in its window.
SELECT
    airport_icao, row_id, gufi,
    nullif(acid, '') AS acid,
    nullif(carrier, '') AS carrier,
    nullif(aircraft_type, '') AS aircraft_type,
    nullif(f.arrival_aerodrome_icao_name, '') AS arrival_aerodrome_icao_name,
    nullif(f.departure_aerodrome_icao_name, '') AS departure_aerodrome_icao_name,
    f.arrival_aerodrome_icao_name IS NOT DISTINCT FROM airport_icao AS isarrival,
    f.departure_aerodrome_icao_name IS NOT DISTINCT FROM airport_icao AS isdeparture,
    nullif(coalesce(arrival_stand_actual, arrival_stand_user, arrival_stand_airline), '')
        AS arrival_stand_actual,
    nullif(coalesce(arrival_spot_actual, arrival_spot_user, arrival_spot_airline), '')
        AS arrival_spot_actual,
    nullif(coalesce(arrival_runway_actual, arrival_runway_user, arrival_runway_assigned,
                    arrival_runway_airline), '') AS arrival_runway_actual,
    nullif(coalesce(departure_stand_actual, departure_stand_user, departure_stand_airline), '')
        AS departure_stand_actual,
    nullif(coalesce(departure_spot_actual, departure_spot_user, departure_spot_airline), '')
        AS departure_spot_actual,
    nullif(coalesce(departure_runway_actual, departure_runway_user, departure_runway_assigned,
                    departure_runway_airline), '') AS departure_runway_actual,
    arrival_runway_actual_time, arrival_movement_area_actual_time, arrival_stand_actual_time,
    departure_runway_actual_time, departure_movement_area_actual_time, departure_stand_actual_time,
    arrival_stand_airline_time, departure_stand_airline_time, departure_stand_initial_time,
    date_diff('us', arrival_movement_area_actual_time, arrival_stand_actual_time) / 1e6
        AS actual_arrival_ramp_taxi_time,
    date_diff('us', arrival_runway_actual_time, arrival_movement_area_actual_time) / 1e6
        AS actual_arrival_ama_taxi_time
FROM flights f
JOIN airports
  ON (f.departure_aerodrome_icao_name = airport_icao
      AND departure_runway_actual_time BETWEEN start_time AND end_time)
  OR (f.arrival_aerodrome_icao_name = airport_icao
      AND (arrival_runway_actual_time BETWEEN start_time AND end_time
           OR arrival_movement_area_actual_time BETWEEN start_time AND end_time
           OR arrival_stand_actual_time BETWEEN start_time AND end_time))
