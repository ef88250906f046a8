-- The vector slots of each arrival's terminal, runway and carrier.
-- uses: ramp_arrivals
WITH arrivals AS (
    SELECT *, coalesce(carrier, 'missing_value') AS carrier_category FROM ramp_arrivals
), seen AS (
    SELECT DISTINCT
        airport_icao, unnest([1, 2, 3]) AS block,
        unnest([terminal, runway, carrier_category]) AS category
    FROM arrivals
    WHERE is_training
), slots AS (
    SELECT *, (row_number() OVER (PARTITION BY airport_icao ORDER BY block, category) - 1)::INTEGER
        AS slot
    FROM seen
    WHERE category IS NOT NULL
)
SELECT
    gufi, airport_icao, terminal, carrier_category,
    max(slot) FILTER (block = 1 AND category = terminal) AS terminal_slot,
    max(slot) FILTER (block = 2 AND category = runway) AS runway_slot,
    max(slot) FILTER (block = 3 AND category = carrier_category) AS carrier_slot,
    count(slot)::INTEGER AS vector_size
FROM arrivals
LEFT JOIN slots USING (airport_icao)
GROUP BY ALL
