WITH c AS (
    SELECT store_location, CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) AS hour,
           CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(transaction_qty) AS BIGINT) AS units,
           count(transaction_id) AS lines
    FROM coffee_transactions WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) IS NOT NULL
    GROUP BY store_location, weekday_number, hour
), d AS (
    SELECT store_location, CAST(isodow(transaction_date) AS INTEGER) AS weekday_number,
           count(DISTINCT transaction_date) AS trading_days
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, weekday_number
), j AS (
    SELECT c.*, d.trading_days, CAST(c.revenue * 100 AS HUGEINT) AS cents, CAST(d.trading_days * 100 AS HUGEINT) AS per
    FROM c JOIN d USING (store_location, weekday_number)
)
SELECT store_location, weekday_number, hour, revenue, units, lines, trading_days,
       (sign(cents) * ((200 * abs(cents) + per) // (2 * per)))::DOUBLE / 100 AS avg_revenue_per_day
FROM j
