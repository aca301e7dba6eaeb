WITH daily AS (
    SELECT store_id, transaction_date, count(transaction_id) AS records
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
), holidays AS (
    SELECT holiday_date, min(bank_holiday) AS bank_holiday FROM holiday_calendar GROUP BY ALL
), levels AS (
    SELECT d.store_id, d.transaction_date, d.records, avg(o.records) AS normal
    FROM daily d JOIN daily o
      ON o.store_id IS NOT DISTINCT FROM d.store_id AND abs(o.transaction_date - d.transaction_date) IN (7, 14, 21, 28)
    WHERE o.transaction_date NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
    GROUP BY ALL
)
SELECT transaction_date, bank_holiday, count(*) AS stores,
       count(*) FILTER (records > normal) AS busier_stores, count(*) FILTER (records < normal) AS quieter_stores,
       sum(records)::BIGINT AS records, sum(normal) AS normal_records,
       100 * (sum(records) - sum(normal)) / nullif(sum(normal), 0) AS pct_difference
FROM levels LEFT JOIN holidays ON holiday_date = transaction_date
GROUP BY transaction_date, bank_holiday
