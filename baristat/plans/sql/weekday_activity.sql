WITH daily AS (
    SELECT transaction_date, dayname(transaction_date) AS week_day, store_location,
           count(transaction_id) AS total_transactions_per_day
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date, store_location
), per_weekday AS (
    SELECT store_location, week_day, sum(total_transactions_per_day) AS wt, count(*) AS wn,
           min(total_transactions_per_day) AS min_transactions_per_day,
           max(total_transactions_per_day) AS max_transactions_per_day
    FROM daily GROUP BY store_location, week_day
), with_store AS (
    SELECT *, sum(wt) OVER (PARTITION BY store_location) AS st, sum(wn) OVER (PARTITION BY store_location) AS sn,
           CAST(rank() OVER (PARTITION BY store_location ORDER BY wt / wn DESC) AS INTEGER) AS ranking
    FROM per_weekday
)
SELECT store_location, week_day, ranking,
       (CASE WHEN (wn) = 0 THEN NULL ELSE sign((wt)::HUGEINT) * sign((wn)::HUGEINT) * ((200 * abs((wt)::HUGEINT) + abs((wn)::HUGEINT)) // (2 * abs((wn)::HUGEINT))) END)::DOUBLE / 100 AS avg_transactions_per_day,
       (CASE WHEN (sn) = 0 THEN NULL ELSE sign((st)::HUGEINT) * sign((sn)::HUGEINT) * ((200 * abs((st)::HUGEINT) + abs((sn)::HUGEINT)) // (2 * abs((sn)::HUGEINT))) END)::DOUBLE / 100 AS store_daily_average,
       (CASE WHEN (wn * sn) = 0 THEN NULL ELSE sign((wt * sn - st * wn)::HUGEINT) * sign((wn * sn)::HUGEINT) * ((200 * abs((wt * sn - st * wn)::HUGEINT) + abs((wn * sn)::HUGEINT)) // (2 * abs((wn * sn)::HUGEINT))) END)::DOUBLE / 100 AS difference_from_normal,
       (CASE WHEN (wn * st) = 0 THEN NULL ELSE sign(((wt * sn - st * wn) * 100)::HUGEINT) * sign((wn * st)::HUGEINT) * ((200 * abs(((wt * sn - st * wn) * 100)::HUGEINT) + abs((wn * st)::HUGEINT)) // (2 * abs((wn * st)::HUGEINT))) END)::DOUBLE / 100 AS pct_difference_from_normal,
       min_transactions_per_day, max_transactions_per_day
FROM with_store
ORDER BY store_location, ranking, week_day
