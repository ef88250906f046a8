-- The runways, stands and carriers seen in training.
-- uses: ramp_arrivals
SELECT
    airport_icao, feature, category,
    (row_number() OVER (PARTITION BY airport_icao, feature ORDER BY category) - 1)::INTEGER
        AS category_index,
    count(*) AS training_rows
FROM (
    UNPIVOT ramp_arrivals
    ON runway AS arrival_runway_actual, stand AS arrival_stand_actual, carrier
    INTO NAME feature VALUE category
)
WHERE is_training
GROUP BY airport_icao, feature, category
