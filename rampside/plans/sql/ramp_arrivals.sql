-- Recorded arrivals with a positive ramp time.
-- uses: recorded_arrivals
SELECT * FROM recorded_arrivals WHERE ramp > 0
