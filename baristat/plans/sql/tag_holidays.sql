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
)
SELECT * FROM tagged
