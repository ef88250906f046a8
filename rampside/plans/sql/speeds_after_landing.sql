-- Every surface speed reported after an arrival's landing.
-- uses: recorded_arrivals
SELECT airport_icao, gufi, ama, report_time, last_asdex_position_speed AS knots
FROM recorded_arrivals
JOIN positions USING (gufi)
WHERE report_time > landing AND NOT isnan(last_asdex_position_speed)
