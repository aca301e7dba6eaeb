SELECT store_location, transaction_date, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT transaction_id) AS records
FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, transaction_date
