WITH m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, product_category, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY month_start, product_category
)
SELECT month_start, product_category, revenue,
       (CASE WHEN ((sum(revenue) OVER (PARTITION BY month_start)) * 100) = 0 THEN NULL ELSE sign((revenue * 10000)::HUGEINT) * sign(((sum(revenue) OVER (PARTITION BY month_start)) * 100)::HUGEINT) * ((200 * abs((revenue * 10000)::HUGEINT) + abs(((sum(revenue) OVER (PARTITION BY month_start)) * 100)::HUGEINT)) // (2 * abs(((sum(revenue) OVER (PARTITION BY month_start)) * 100)::HUGEINT))) END)::DOUBLE / 100 AS share_pct
FROM m
