WITH m AS (
    SELECT store_location, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(DISTINCT transaction_id) AS records
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, month_start
), l AS (SELECT *, lag(records) OVER (PARTITION BY store_location ORDER BY month_start) AS prev_records FROM m)
SELECT store_location, month_start, records, prev_records, records - prev_records AS records_diff,
       (CASE WHEN (prev_records) = 0 THEN NULL ELSE sign(((records - prev_records) * 100)::HUGEINT) * sign((prev_records)::HUGEINT) * ((200 * abs(((records - prev_records) * 100)::HUGEINT) + abs((prev_records)::HUGEINT)) // (2 * abs((prev_records)::HUGEINT))) END)::DOUBLE / 100 AS pct_diff
FROM l
