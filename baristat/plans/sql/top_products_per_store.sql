WITH per_product AS (
    SELECT store_location, product_category, product_detail, sum((unit_price * transaction_qty)) AS revenue
    FROM coffee_transactions
    GROUP BY store_location, product_category, product_detail
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY store_location ORDER BY revenue DESC NULLS LAST) AS rank_position
    FROM per_product
)
SELECT store_location, product_category, product_detail,
       CAST(round(revenue, 0) AS DECIMAL(38,0)) AS product_revenue,
       CAST(rank_position AS INTEGER) AS rank_position
FROM ranked
WHERE rank_position <= 5
ORDER BY store_location, rank_position, product_category, product_detail
