WITH monthly AS (
    SELECT store_location, CAST(month(transaction_date) AS INTEGER) AS months, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS month_revenue
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY store_location, months
), lagged AS (
    SELECT *, lag(month_revenue) OVER (PARTITION BY store_location ORDER BY months) AS prev_month_revenue
    FROM monthly
)
SELECT store_location, months, month_revenue, prev_month_revenue,
       CAST(month_revenue - prev_month_revenue AS DECIMAL(38,2)) AS total_diff,
       (CASE WHEN (prev_month_revenue * 100) = 0 THEN NULL ELSE sign(((month_revenue - prev_month_revenue) * 10000)::HUGEINT) * sign((prev_month_revenue * 100)::HUGEINT) * ((200 * abs(((month_revenue - prev_month_revenue) * 10000)::HUGEINT) + abs((prev_month_revenue * 100)::HUGEINT)) // (2 * abs((prev_month_revenue * 100)::HUGEINT))) END)::DOUBLE / 100 AS pct_diff
FROM lagged
