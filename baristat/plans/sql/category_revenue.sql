SELECT product_category, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS category_revenue,
       CAST(sum(transaction_qty) AS BIGINT) AS units_sold,
       count(DISTINCT transaction_id) AS total_transactions
FROM coffee_transactions
GROUP BY product_category
ORDER BY category_revenue DESC NULLS LAST, product_category
