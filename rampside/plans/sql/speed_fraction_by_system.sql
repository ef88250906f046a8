-- Each arrival's share of speeds at 4 knots or more among the surface radar's own reports.
-- uses: reports_in_window
SELECT
    airport_icao, gufi,
    avg((position_speed >= 4)::INTEGER) FILTER (NOT isnan(position_speed))
        AS fraction_speed_gte_threshold
FROM reports_in_window
WHERE system_id = 'ASDEX'
GROUP BY ALL
