"""Column name constants shared by most jobs."""

AIRPORT = "airport_icao"
FLIGHT_ID = "gufi"
AIRPORT_FLIGHT_KEY = [AIRPORT, FLIGHT_ID]
# The same key for joins and windows. Spark sorts fastest with the high-cardinality column first.
VISIT_KEY = [FLIGHT_ID, AIRPORT]

ORIGIN = "departure_aerodrome_icao_name"
DESTINATION = "arrival_aerodrome_icao_name"
ORIGIN_IATA = "departure_aerodrome_iata_name"
DESTINATION_IATA = "arrival_aerodrome_iata_name"
RUNWAY = "arrival_runway_actual"
STAND = "arrival_stand_actual"
DEPARTURE_RUNWAY = "departure_runway_actual"
DEPARTURE_STAND = "departure_stand_actual"

# An arrival crosses the movement area (AMA) from landing to ramp entry, then the ramp.
LANDING = "arrival_runway_actual_time"
RAMP_ENTRY = "arrival_movement_area_actual_time"
PARKING = "arrival_stand_actual_time"
ARRIVAL_TIMES = (LANDING, RAMP_ENTRY, PARKING)

PUSHBACK = "departure_stand_actual_time"
RAMP_EXIT = "departure_movement_area_actual_time"
TAKEOFF = "departure_runway_actual_time"
DEPARTURE_TIMES = (PUSHBACK, RAMP_EXIT, TAKEOFF)

AIRLINE_LANDING = "arrival_runway_airline_time"
AIRLINE_PARKING = "arrival_stand_airline_time"
AIRLINE_PUSHBACK = "departure_stand_airline_time"
PLANNED_PUSHBACK = "departure_stand_initial_time"

AMA_TAXI_TIME = "actual_arrival_ama_taxi_time"
RAMP_TAXI_TIME = "actual_arrival_ramp_taxi_time"
TOTAL_TAXI_TIME = "actual_arrival_total_taxi_time"

UNDELAYED_RAMP = "undelayed_arrival_ramp_transit_time"
UNDELAYED_AMA = "undelayed_arrival_ama_transit_time"
UNDELAYED_TOTAL = "undelayed_arrival_total_transit_time"
UNDELAYED_TIMES = (UNDELAYED_RAMP, UNDELAYED_AMA, UNDELAYED_TOTAL)

SURFACE_SPEED = "last_asdex_position_speed"
SPEED_FRACTION = "fraction_speed_gte_threshold"
UNIMPEDED = "unimpeded_ama"

PHASE_COUNTS = (
    "arr_runway_ama_count",
    "ama_gate_count",
    "dep_stand_ama_count",
    "dep_ama_runway_count",
)
SURFACE_TOTAL = "total_flights_on_surface"
TRAFFIC_COUNTS = (*PHASE_COUNTS, SURFACE_TOTAL)
GATE_OCCUPIED = "gate_occupied_at_landing_proxy"

SPLIT = "split_group"
MISSING_CORE_FEATURES = "missing_core_features"
