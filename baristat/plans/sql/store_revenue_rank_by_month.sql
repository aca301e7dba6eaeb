WITH m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, store_location, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY month_start, store_location
)
SELECT month_start, store_location, revenue,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_in_month,
       count(*) OVER (PARTITION BY month_start) AS stores_in_month
FROM m
