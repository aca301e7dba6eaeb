WITH points AS (
    SELECT store_location, product_id, unit_price,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM coffee_transactions
    WHERE unit_price > 0 AND transaction_date IS NOT NULL AND store_location IS NOT NULL
    GROUP BY store_location, product_id, unit_price
), changes AS (
    SELECT p.store_location, p.product_id, p.first_date AS change_date, list_sort(list(p.unit_price)) AS new_prices
    FROM points p
    WHERE EXISTS (SELECT 1 FROM points o WHERE o.store_location = p.store_location
                  AND o.product_id = p.product_id AND o.last_date < p.first_date)
    GROUP BY p.store_location, p.product_id, p.first_date
), hits AS (
    SELECT c.store_location, c.product_id, c.change_date, c.new_prices,
           CAST(floor((t.transaction_date - c.change_date) / 7) AS INTEGER) AS week_offset,
           t.transaction_id, t.transaction_qty
    FROM coffee_transactions t
    JOIN changes c ON t.store_location = c.store_location AND t.product_id = c.product_id
    WHERE t.transaction_date >= c.change_date - 28 AND t.transaction_date < c.change_date + 28
)
SELECT store_location, product_id, change_date, new_prices, week_offset,
       (change_date + 7 * week_offset)::DATE AS week_start,
       CAST(sum(transaction_qty) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT transaction_id) AS records
FROM hits GROUP BY store_location, product_id, change_date, new_prices, week_offset
