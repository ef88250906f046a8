-- Each flight as it was last loaded.
SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY row_id DESC) = 1
