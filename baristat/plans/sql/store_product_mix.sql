WITH m AS (
    SELECT store_location, product_category, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
    FROM coffee_transactions GROUP BY store_location, product_category
)
SELECT store_location, product_category, revenue,
       (CASE WHEN ((sum(revenue) OVER (PARTITION BY store_location)) * 100) = 0 THEN NULL ELSE sign((revenue * 10000)::HUGEINT) * sign(((sum(revenue) OVER (PARTITION BY store_location)) * 100)::HUGEINT) * ((200 * abs((revenue * 10000)::HUGEINT) + abs(((sum(revenue) OVER (PARTITION BY store_location)) * 100)::HUGEINT)) // (2 * abs(((sum(revenue) OVER (PARTITION BY store_location)) * 100)::HUGEINT))) END)::DOUBLE / 100 AS revenue_share_pct
FROM m
