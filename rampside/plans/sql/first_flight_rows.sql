-- Each flight as it was first loaded.
SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY row_id) = 1
