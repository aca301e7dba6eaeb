SELECT store_location, count(DISTINCT transaction_id) AS transactions_records,
       CAST(sum(transaction_qty) AS BIGINT) AS total_units, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS total_revenue
FROM coffee_transactions
GROUP BY store_location
ORDER BY total_revenue DESC NULLS LAST, store_location
