-- Each flight's aircraft class.
-- uses: first_flight_rows
SELECT
    gufi, aircraft_type, coalesce(category, 'OTHER') AS aircraft_category,
    (aircraft_category = 'NB')::INTEGER AS class_nb,
    (aircraft_category = 'RJ')::INTEGER AS class_rj,
    (aircraft_category = 'WB')::INTEGER AS class_wb,
    (aircraft_category = 'OTHER')::INTEGER AS class_other
FROM (SELECT gufi, nullif(aircraft_type, '') AS aircraft_type FROM first_flight_rows)
LEFT JOIN aircraft_classes USING (aircraft_type)
