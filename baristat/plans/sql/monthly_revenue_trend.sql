SELECT store_location, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, month_start
