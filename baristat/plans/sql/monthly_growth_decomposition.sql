WITH m AS (
    SELECT store_location, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue, count(*) AS line_count,
           sum(transaction_qty) AS units
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL AND unit_price IS NOT NULL AND transaction_qty IS NOT NULL
    GROUP BY store_location, month_start
), f AS (
    SELECT store_location, month_start, revenue, line_count,
           units::DOUBLE / line_count AS units_per_line,
           CASE WHEN units <> 0 THEN revenue::DOUBLE / units END AS revenue_per_unit
    FROM m
), l AS (
    SELECT *, lag(revenue::DOUBLE) OVER w AS p_rev, lag(line_count::DOUBLE) OVER w AS p_lc,
           lag(units_per_line) OVER w AS p_upl, lag(revenue_per_unit) OVER w AS p_rpu
    FROM f WINDOW w AS (PARTITION BY store_location ORDER BY month_start)
)
SELECT store_location, month_start, revenue, line_count, units_per_line, revenue_per_unit,
       CASE WHEN p_rev <> 0 THEN 100 * (revenue::DOUBLE / p_rev - 1) END AS revenue_change_pct,
       CASE WHEN p_lc <> 0 THEN 100 * (line_count::DOUBLE / p_lc - 1) END AS line_count_change_pct,
       CASE WHEN p_upl <> 0 THEN 100 * (units_per_line / p_upl - 1) END AS units_per_line_change_pct,
       CASE WHEN p_rpu <> 0 THEN 100 * (revenue_per_unit / p_rpu - 1) END AS revenue_per_unit_change_pct
FROM l
