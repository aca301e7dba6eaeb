SELECT product_type, count(product_type) AS sales_count,
       CAST(round(count(product_type) * unit_price, 2) AS DECIMAL(38,2)) AS total_item_revenue
FROM coffee_transactions
GROUP BY product_type, unit_price
ORDER BY sales_count DESC, product_type, unit_price
