WITH days AS (
    SELECT DISTINCT store_location, transaction_date FROM coffee_transactions WHERE transaction_date IS NOT NULL
), span AS (
    SELECT store_location, min(transaction_date) AS first_trading_day, max(transaction_date) AS last_trading_day,
           count(*) AS trading_days
    FROM days GROUP BY store_location
), gaps AS (
    SELECT store_location, prev + 1 AS gap_start, transaction_date - 1 AS gap_end,
           CAST(transaction_date - prev - 1 AS INTEGER) AS gap_days
    FROM (SELECT store_location, transaction_date,
                 lag(transaction_date) OVER (PARTITION BY store_location ORDER BY transaction_date) AS prev
          FROM days)
    WHERE transaction_date - prev > 1
)
SELECT s.store_location, s.first_trading_day, s.last_trading_day, s.trading_days,
       g.gap_start::DATE AS gap_start, g.gap_end::DATE AS gap_end, g.gap_days
FROM span s LEFT JOIN gaps g USING (store_location)
