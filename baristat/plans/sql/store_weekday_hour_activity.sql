WITH c AS (
    SELECT store_location, CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) AS hour,
           count(transaction_id) AS records
    FROM coffee_transactions WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) IS NOT NULL
    GROUP BY store_location, weekday_number, hour
), d AS (
    SELECT store_location, CAST(isodow(transaction_date) AS INTEGER) AS weekday_number,
           count(DISTINCT transaction_date) AS trading_days
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY store_location, weekday_number
)
SELECT c.store_location, c.weekday_number, c.hour, c.records, d.trading_days,
       c.records::DOUBLE / d.trading_days AS avg_records_per_day
FROM c JOIN d USING (store_location, weekday_number)
