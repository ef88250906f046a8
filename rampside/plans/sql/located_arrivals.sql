-- Arrivals with all three times, a stand and a runway.
-- uses: common_table
SELECT *
FROM common_table
WHERE isarrival
  AND arrival_runway_actual_time IS NOT NULL
  AND arrival_movement_area_actual_time IS NOT NULL
  AND arrival_stand_actual_time IS NOT NULL
  AND arrival_stand_actual IS NOT NULL
  AND arrival_runway_actual IS NOT NULL
