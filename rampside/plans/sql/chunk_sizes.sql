-- The flights rows of each airport's five-day chunks.
WITH milestones AS (
    SELECT row_id, gufi, departure_aerodrome_icao_name AS airport_icao,
           departure_runway_actual_time AS seen
    FROM flights
    UNION ALL
    SELECT row_id, gufi, arrival_aerodrome_icao_name,
           unnest([arrival_runway_actual_time, arrival_movement_area_actual_time,
                   arrival_stand_actual_time])
    FROM flights
), placed AS (
    SELECT airport_icao, start_time, row_id, gufi,
           min(date_diff('us', start_time, seen) // 432000000000)::INTEGER AS chunk_index
    FROM milestones
    JOIN airports USING (airport_icao)
    WHERE seen BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT
    airport_icao, chunk_index, start_time + to_days(5 * chunk_index) AS chunk_start,
    count(*) AS saved_rows, count(DISTINCT gufi) AS saved_flights,
    min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM placed
GROUP BY ALL
