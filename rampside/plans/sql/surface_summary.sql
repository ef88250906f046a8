-- Flow, metering, gate conflicts and wake class.
-- uses: summaries_in_window
SELECT
    airport_icao, summary_id, gufi, isarrival, isdeparture,
    departure_runway_actual_time, arrival_stand_actual_time,
    nullif(flow_at_on, '') AS flow_at_on,
    metered_indicator,
    if(isnan(actual_gate_hold), NULL, actual_gate_hold) AS actual_gate_hold,
    nullif(associated_gate_conflict_gufi, '') AS associated_gate_conflict_gufi,
    nullif(wake_turbulence_category, '') AS wake_turbulence_category
FROM summaries_in_window
