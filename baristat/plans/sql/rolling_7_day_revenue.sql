WITH d AS (
    SELECT store_location, transaction_date, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, transaction_date
)
SELECT store_location, transaction_date, revenue,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS revenue_7d, CAST(count(*) OVER w AS INTEGER) AS days_with_sales
FROM d
WINDOW w AS (PARTITION BY store_location ORDER BY transaction_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
