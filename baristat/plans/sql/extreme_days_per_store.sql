WITH daily AS (
    SELECT transaction_date, dayname(transaction_date) AS week_day, store_location,
           count(transaction_id) AS total_transactions_per_day
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date, store_location
), cal AS (
    SELECT holiday_date, min(bank_holiday) AS bank_holiday
    FROM holiday_calendar GROUP BY holiday_date
), r AS (
    SELECT *, rank() OVER (PARTITION BY store_location ORDER BY total_transactions_per_day DESC) AS rb,
              rank() OVER (PARTITION BY store_location ORDER BY total_transactions_per_day ASC) AS rq
    FROM daily
), picks AS (
    SELECT store_location, 'busiest' AS extreme, transaction_date, week_day, total_transactions_per_day, rb AS rank_position FROM r WHERE rb <= 3
    UNION ALL
    SELECT store_location, 'quietest', transaction_date, week_day, total_transactions_per_day, rq FROM r WHERE rq <= 3
)
SELECT p.store_location, p.extreme, p.transaction_date, p.week_day, p.total_transactions_per_day,
       CAST(p.rank_position AS INTEGER) AS rank_position, c.bank_holiday
FROM picks p LEFT JOIN cal c ON p.transaction_date = c.holiday_date
