SELECT product_detail, product_category, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS total_revenue_product,
       CAST(sum(transaction_qty) AS BIGINT) AS units_sold,
       count(DISTINCT transaction_id) AS total_transactions
FROM coffee_transactions
GROUP BY product_detail, product_category
ORDER BY total_revenue_product DESC NULLS LAST, product_detail, product_category
