-- Each arrival's share of surface speeds at 4 knots or more.
-- uses: reports_in_window
SELECT
    airport_icao, gufi,
    avg((last_asdex_position_speed >= 4)::INTEGER) FILTER (NOT isnan(last_asdex_position_speed))
        AS fraction_speed_gte_threshold
FROM reports_in_window
GROUP BY ALL
