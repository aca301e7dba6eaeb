WITH store_months AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, sum(unit_price * transaction_qty) AS revenue
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
), opened AS (
    SELECT store_id, min(month_start) AS month_start FROM store_months GROUP BY ALL
    HAVING min(month_start) > (SELECT min(month_start) FROM store_months)
), chain AS (
    SELECT month_start, sum(revenue) AS revenue FROM store_months GROUP BY ALL
), comparable AS (
    SELECT now.month_start, count(*) AS stores, sum(now.revenue) AS revenue, sum(before.revenue) AS revenue_year_before
    FROM store_months now
    JOIN store_months before ON before.store_id = now.store_id AND before.month_start = now.month_start - INTERVAL 1 YEAR
    WHERE NOT EXISTS (SELECT 1 FROM opened o WHERE o.store_id = before.store_id AND o.month_start = before.month_start)
    GROUP BY ALL
), months AS (
    SELECT now.month_start, now.revenue, before.revenue AS revenue_year_before,
           coalesce(c.stores, 0) AS comparable_stores, c.revenue AS comparable_revenue,
           c.revenue_year_before AS comparable_revenue_year_before
    FROM chain now
    JOIN chain before ON before.month_start = now.month_start - INTERVAL 1 YEAR
    LEFT JOIN comparable c ON c.month_start = now.month_start
)
SELECT month_start, revenue, revenue_year_before,
       CASE WHEN revenue_year_before <> 0 THEN
           sign(revenue - revenue_year_before) * ((abs(revenue - revenue_year_before) * 100)::HUGEINT * 20000 + (revenue_year_before * 100)::HUGEINT)
           // (2 * (revenue_year_before * 100)::HUGEINT) / 100.0 END AS growth_pct,
       comparable_stores, comparable_revenue, comparable_revenue_year_before,
       CASE WHEN comparable_revenue_year_before <> 0 THEN
           sign(comparable_revenue - comparable_revenue_year_before) * ((abs(comparable_revenue - comparable_revenue_year_before) * 100)::HUGEINT * 20000 + (comparable_revenue_year_before * 100)::HUGEINT)
           // (2 * (comparable_revenue_year_before * 100)::HUGEINT) / 100.0 END AS comparable_growth_pct
FROM months
