-- How the categories differ between the training and the validation window.
-- uses: recorded_arrivals
WITH counted AS (
    SELECT
        airport_icao, feature, category,
        count(*) FILTER (is_training) AS trained, count(*) FILTER (is_validation) AS validated,
        sum(trained) OVER per_feature::BIGINT AS training_rows,
        sum(validated) OVER per_feature::BIGINT AS validation_rows
    FROM recorded_arrivals UNPIVOT INCLUDE NULLS (category FOR feature IN (
        runway AS arrival_runway_actual, stand AS arrival_stand_actual, carrier, aircraft_type))
    GROUP BY airport_icao, feature, category
    WINDOW per_feature AS (PARTITION BY airport_icao, feature)
)
SELECT
    airport_icao, feature, training_rows, validation_rows,
    sum(if(trained = 0 AND category IS NOT NULL, validated, 0))::BIGINT AS unseen_rows,
    count(category) FILTER (trained = 0 AND validated > 0) AS unseen_categories,
    sum(abs(trained / training_rows - validated / validation_rows)) / 2 AS share_distance
FROM counted
WHERE training_rows > 0 AND validation_rows > 0
GROUP BY ALL
