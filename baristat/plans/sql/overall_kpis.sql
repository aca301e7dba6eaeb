SELECT CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(transaction_qty) AS BIGINT) AS total_units_sold,
       count(DISTINCT transaction_id) AS transactions_records
FROM coffee_transactions
