WITH b AS (
    SELECT store_location, date_trunc('month', transaction_date)::DATE AS month_start, transaction_id,
           count(*) AS lines_per_record
    FROM coffee_transactions WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY store_location, month_start, transaction_id
), s AS (
    SELECT store_location, month_start, lines_per_record, count(*) AS records
    FROM b GROUP BY store_location, month_start, lines_per_record
), t AS (
    SELECT *, CAST(records * 100 AS HUGEINT) AS n,
           CAST(sum(records) OVER (PARTITION BY store_location, month_start) AS HUGEINT) AS total
    FROM s
)
SELECT store_location, month_start, lines_per_record, records,
       (sign(n) * ((200 * abs(n) + total) // (2 * total)))::DOUBLE / 100 AS share_pct
FROM t
