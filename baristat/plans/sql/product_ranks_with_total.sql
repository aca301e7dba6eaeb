WITH p AS (
    SELECT product_detail, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue, count(transaction_id) AS records
    FROM coffee_transactions
    WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY product_detail
)
SELECT false AS is_total, product_detail, revenue, records,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS frequency_rank
FROM p
UNION ALL
SELECT true, NULL, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)), count(transaction_id), NULL, NULL
FROM coffee_transactions
WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
HAVING count(*) > 0
