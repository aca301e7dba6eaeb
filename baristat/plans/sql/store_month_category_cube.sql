SELECT CAST(CASE grouping(store_location, month_start, product_category)
                WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       store_location, month_start, product_category, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start FROM coffee_transactions WHERE transaction_date IS NOT NULL)
GROUP BY ROLLUP (store_location, month_start, product_category)
