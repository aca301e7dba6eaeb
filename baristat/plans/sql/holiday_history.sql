WITH daily AS (
    SELECT transaction_date, dayname(transaction_date) AS week_day, store_location,
           count(transaction_id) AS total_transactions_per_day
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date, store_location
), cal AS (
    SELECT holiday_date, min(bank_holiday) AS bank_holiday
    FROM holiday_calendar GROUP BY holiday_date
), tagged AS (
    SELECT d.*, CASE WHEN c.holiday_date IS NOT NULL THEN 'YES' ELSE 'NO' END AS is_bank_holiday,
           c.bank_holiday
    FROM daily d LEFT JOIN cal c ON d.transaction_date = c.holiday_date
), based AS (
    SELECT *,
           sum(CASE WHEN is_bank_holiday = 'NO' THEN total_transactions_per_day END)
               OVER (PARTITION BY store_location, week_day) AS ordinary_total,
           count(CASE WHEN is_bank_holiday = 'NO' THEN total_transactions_per_day END)
               OVER (PARTITION BY store_location, week_day) AS ordinary_days
    FROM tagged
), h AS (
    SELECT *, CASE WHEN ordinary_days > 0 AND ordinary_total <> 0
                   THEN 100.0 * (total_transactions_per_day::DOUBLE * ordinary_days - ordinary_total) / ordinary_total END AS pct
    FROM based WHERE is_bank_holiday = 'YES'
)
SELECT store_location, bank_holiday, count(*) AS occurrences, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign((sum(total_transactions_per_day))::HUGEINT) * sign((count(*))::HUGEINT) * ((200 * abs((sum(total_transactions_per_day))::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))) END)::DOUBLE / 100 AS avg_transactions,
       round(avg(pct), 2) AS avg_pct_difference
FROM h GROUP BY store_location, bank_holiday
