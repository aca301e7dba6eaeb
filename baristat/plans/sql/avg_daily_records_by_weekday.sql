SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, dayname(transaction_date) AS week_day,
       count(transaction_id) / count(DISTINCT transaction_date) AS avg_daily_records
FROM coffee_transactions WHERE transaction_date IS NOT NULL
GROUP BY weekday_number, week_day ORDER BY weekday_number
