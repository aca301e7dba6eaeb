WITH d AS (
    SELECT store_location, transaction_date, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, transaction_date
)
SELECT store_location, transaction_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_location, year(transaction_date) ORDER BY transaction_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS year_to_date_revenue
FROM d
