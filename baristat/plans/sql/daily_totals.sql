WITH daily AS (
    SELECT transaction_date, dayname(transaction_date) AS week_day, store_location,
           count(transaction_id) AS total_transactions_per_day
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date, store_location
)
SELECT * FROM daily
