SELECT CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(transaction_qty) AS BIGINT) AS total_units_sold,
       count(DISTINCT transaction_id) AS transaction_records, (CASE WHEN (count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100) = 0 THEN NULL ELSE sign((sum(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)))::HUGEINT) * sign((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT) * ((200 * abs((sum(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)))::HUGEINT) + abs((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT)) // (2 * abs((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT))) END)::DOUBLE / 100 AS avg_record_value
FROM coffee_transactions
