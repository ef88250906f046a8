-- Each arrival's reports, and how many of them are fast.
-- uses: speeds_after_landing
SELECT
    gufi, airport_icao, count(*) AS reports, count(*) FILTER (knots >= 4) AS fast_reports,
    fast_reports / reports AS fraction_speed_gte_threshold, fast_reports = reports AS unimpeded_ama
FROM speeds_after_landing
GROUP BY gufi, airport_icao
