SELECT store_location, count(transaction_id) / count(DISTINCT transaction_date) AS avg_daily_records
FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location
