WITH p AS (
    SELECT store_id, store_location, count(*) AS lines FROM coffee_transactions GROUP BY store_id, store_location
)
SELECT store_id, store_location, lines, count(*) OVER (PARTITION BY store_id) AS variants,
       row_number() OVER (PARTITION BY store_id ORDER BY lines DESC, store_location) = 1 AS is_main
FROM p
