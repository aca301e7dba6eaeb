WITH per_type AS (
    SELECT store_location, product_category, product_type,
           count(product_type) AS sales_count, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS total_revenue
    FROM coffee_transactions
    GROUP BY store_location, product_category, product_type
), ranked AS (
    SELECT CAST(rank() OVER (PARTITION BY store_location ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_sales_revenue,
           CAST(rank() OVER (PARTITION BY store_location ORDER BY sales_count DESC) AS INTEGER) AS rank_sales_count,
           store_location, product_category, product_type, sales_count, total_revenue
    FROM per_type
)
SELECT * FROM ranked WHERE rank_sales_revenue <= 5 AND rank_sales_count <= 5
