-- Free-flow times and the columns that link them to flights.
-- uses: summaries_in_window
SELECT
    airport_icao, summary_id, gufi, nullif(acid, '') AS acid, isarrival, isdeparture,
    departure_stand_initial_time,
    nullif(arrival_aerodrome_icao_name, '') AS arrival_aerodrome_icao_name,
    nullif(departure_aerodrome_icao_name, '') AS departure_aerodrome_icao_name,
    if(isnan(undelayed_arrival_ramp_transit_time), NULL, undelayed_arrival_ramp_transit_time)
        AS undelayed_arrival_ramp_transit_time,
    if(isnan(undelayed_arrival_ama_transit_time), NULL, undelayed_arrival_ama_transit_time)
        AS undelayed_arrival_ama_transit_time,
    if(isnan(undelayed_arrival_total_transit_time), NULL, undelayed_arrival_total_transit_time)
        AS undelayed_arrival_total_transit_time
FROM summaries_in_window
