WITH days AS (
    SELECT DISTINCT store_id, isodow(transaction_date)::INT AS weekday_number, transaction_date
    FROM coffee_transactions WHERE transaction_date IS NOT NULL
), peak AS (
    SELECT store_id, product_id, transaction_date, coalesce(sum(transaction_qty), 0) AS units
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL AND regexp_matches(transaction_time, '^0?[89]:[0-5][0-9]:[0-5][0-9]$')
    GROUP BY ALL
), sold AS (
    SELECT DISTINCT store_id, isodow(transaction_date)::INT AS weekday_number, product_id FROM peak
), every_day AS (
    SELECT store_id, weekday_number, product_id, coalesce(units, 0) AS units,
           row_number() OVER (PARTITION BY store_id, weekday_number, product_id ORDER BY coalesce(units, 0)) AS place,
           count(*) OVER (PARTITION BY store_id, weekday_number, product_id) AS trading_days
    FROM sold JOIN days USING (store_id, weekday_number) LEFT JOIN peak USING (store_id, product_id, transaction_date)
)
SELECT store_id, weekday_number, product_id, any_value(trading_days) AS trading_days,
       sum(units)::DOUBLE / any_value(trading_days) AS avg_units,
       max(units) FILTER (WHERE place = (9 * trading_days + 9) // 10)::BIGINT AS units_to_prepare
FROM every_day GROUP BY ALL
