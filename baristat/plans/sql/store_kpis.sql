SELECT store_location, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(transaction_qty) AS BIGINT) AS units_sold,
       count(DISTINCT transaction_id) AS transactions
FROM coffee_transactions
GROUP BY store_location
ORDER BY revenue DESC NULLS LAST, store_location
