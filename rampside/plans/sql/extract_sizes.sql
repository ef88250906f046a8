-- Rows and distinct flights per airport and extract.
-- uses: flight_summary, runway_actuals, speed_fraction, undelayed_extract
-- uses: airline_estimate, scheduled_estimate
WITH saved AS (
    SELECT airport_icao, 'flight_summary' AS extract_name, gufi FROM flight_summary
    UNION ALL SELECT airport_icao, 'runway_actuals', gufi FROM runway_actuals
    UNION ALL SELECT airport_icao, 'speed_fraction', gufi FROM speed_fraction
    UNION ALL SELECT airport_icao, 'undelayed_times', gufi FROM undelayed_extract
    UNION ALL SELECT airport_icao, 'airline_estimate', gufi FROM airline_estimate
    UNION ALL SELECT airport_icao, 'scheduled_estimate', gufi FROM scheduled_estimate
), expected AS (
    SELECT
        airport_icao,
        unnest(['flight_summary', 'runway_actuals', 'speed_fraction', 'undelayed_times',
                'airline_estimate', 'scheduled_estimate']) AS extract_name
    FROM airports
)
SELECT airport_icao, extract_name, count(gufi) AS saved_rows, count(DISTINCT gufi) AS saved_flights
FROM expected
LEFT JOIN saved USING (airport_icao, extract_name)
GROUP BY ALL
