WITH trading AS (
    SELECT store_id, transaction_date, row_number() OVER (PARTITION BY store_id ORDER BY transaction_date) AS number
    FROM (SELECT DISTINCT store_id, transaction_date FROM coffee_transactions WHERE transaction_date IS NOT NULL)
), sold AS (
    SELECT store_id, product_id, transaction_date, coalesce(sum(transaction_qty), 0) AS units
    FROM coffee_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT store_id, product_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date, sum(units) AS units
    FROM sold GROUP BY ALL
), unsold AS (
    -- Every trading day within a product's span on which it has no row; runs share number - rank.
    SELECT s.store_id, s.product_id, t.transaction_date,
           t.number - row_number() OVER (PARTITION BY s.store_id, s.product_id ORDER BY t.number) AS run
    FROM spans s JOIN trading t ON t.store_id = s.store_id AND t.transaction_date BETWEEN first_date AND last_date
    ANTI JOIN sold d ON d.store_id = s.store_id AND d.product_id = s.product_id AND d.transaction_date = t.transaction_date
), rates AS (
    SELECT s.store_id, s.product_id, any_value(s.units) / count(*) AS units_per_day
    FROM spans s JOIN trading t ON t.store_id = s.store_id AND t.transaction_date BETWEEN first_date AND last_date
    GROUP BY ALL
)
SELECT store_id, product_id, min(transaction_date) AS gap_start, max(transaction_date) AS gap_end,
       count(*) AS trading_days, count(*) * any_value(units_per_day) AS expected_units
FROM unsold JOIN rates USING (store_id, product_id)
GROUP BY store_id, product_id, run
