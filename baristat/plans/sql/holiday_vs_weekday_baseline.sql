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
)
SELECT store_location, transaction_date, week_day, bank_holiday, total_transactions_per_day,
       (CASE WHEN (ordinary_days) = 0 THEN NULL ELSE sign((ordinary_total)::HUGEINT) * sign((ordinary_days)::HUGEINT) * ((200 * abs((ordinary_total)::HUGEINT) + abs((ordinary_days)::HUGEINT)) // (2 * abs((ordinary_days)::HUGEINT))) END)::DOUBLE / 100 AS normal_weekday_average,
       (CASE WHEN (ordinary_days) = 0 THEN NULL ELSE sign((total_transactions_per_day * ordinary_days - ordinary_total)::HUGEINT) * sign((ordinary_days)::HUGEINT) * ((200 * abs((total_transactions_per_day * ordinary_days - ordinary_total)::HUGEINT) + abs((ordinary_days)::HUGEINT)) // (2 * abs((ordinary_days)::HUGEINT))) END)::DOUBLE / 100 AS difference_from_normal_weekday,
       (CASE WHEN (ordinary_total) = 0 THEN NULL ELSE sign(((total_transactions_per_day * ordinary_days - ordinary_total) * 100)::HUGEINT) * sign((ordinary_total)::HUGEINT) * ((200 * abs(((total_transactions_per_day * ordinary_days - ordinary_total) * 100)::HUGEINT) + abs((ordinary_total)::HUGEINT)) // (2 * abs((ordinary_total)::HUGEINT))) END)::DOUBLE / 100 AS pct_difference_from_normal_weekday
FROM based
WHERE is_bank_holiday = 'YES'
ORDER BY store_location, transaction_date
