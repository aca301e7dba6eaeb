WITH products AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, product_id,
           sum(unit_price * transaction_qty) AS revenue, sum(transaction_qty) AS units
    FROM coffee_transactions
    WHERE transaction_date IS NOT NULL AND unit_price IS NOT NULL AND transaction_qty IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT store_id, month_start, sum(revenue) AS revenue, sum(units) AS units FROM products GROUP BY ALL
), pairs AS (
    SELECT *, lag(month_start) OVER w AS last_month, lag(revenue) OVER w AS last_revenue, lag(units) OVER w AS last_units
    FROM months WINDOW w AS (PARTITION BY store_id ORDER BY month_start)
), prices AS (
    SELECT p.store_id, p.month_start,
           sum(now.units * (now.revenue::DOUBLE / now.units - before.revenue::DOUBLE / before.units)) AS effect
    FROM pairs p
    JOIN products now ON now.store_id = p.store_id AND now.month_start = p.month_start AND now.units > 0
    JOIN products before ON before.store_id = p.store_id AND before.month_start = p.last_month
                        AND before.product_id = now.product_id AND before.units > 0
    GROUP BY ALL
), effects AS (
    SELECT p.store_id, p.month_start, p.revenue, p.revenue - p.last_revenue AS revenue_change,
           CASE WHEN last_units <> 0 THEN (p.units - last_units)::DOUBLE * last_revenue::DOUBLE / last_units::DOUBLE END AS volume_effect,
           CASE WHEN last_month IS NOT NULL THEN coalesce(prices.effect, 0) END AS price_effect
    FROM pairs p LEFT JOIN prices USING (store_id, month_start)
)
SELECT *, revenue_change::DOUBLE - volume_effect - price_effect AS mix_effect FROM effects
