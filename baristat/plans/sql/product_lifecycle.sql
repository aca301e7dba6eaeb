SELECT product_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT transaction_date) AS active_days, count(DISTINCT store_id) AS stores, count(*) AS lines
FROM coffee_transactions GROUP BY product_id
