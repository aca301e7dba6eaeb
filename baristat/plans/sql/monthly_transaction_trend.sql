SELECT store_location, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(DISTINCT transaction_id) AS records
FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, month_start
