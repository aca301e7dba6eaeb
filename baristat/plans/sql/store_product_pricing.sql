WITH p AS (
    SELECT store_location, product_category, product_detail, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(transaction_qty) AS BIGINT) AS units, min(unit_price) AS min_price, max(unit_price) AS max_price
    FROM coffee_transactions WHERE unit_price IS NOT NULL AND transaction_qty IS NOT NULL
    GROUP BY store_location, product_category, product_detail
)
SELECT store_location, product_category, product_detail, revenue, units,
       (CASE WHEN (units * 100) = 0 THEN NULL ELSE sign((revenue * 100)::HUGEINT) * sign((units * 100)::HUGEINT) * ((200 * abs((revenue * 100)::HUGEINT) + abs((units * 100)::HUGEINT)) // (2 * abs((units * 100)::HUGEINT))) END)::DOUBLE / 100 AS revenue_per_unit, min_price, max_price
FROM p
