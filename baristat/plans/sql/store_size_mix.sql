WITH sized AS (
    SELECT store_location, product_type, transaction_qty, unit_price,
           nullif(regexp_extract(product_detail, ' (Sm|Rg|Lg)$', 1), '') AS cup_size
    FROM coffee_transactions
), m AS (
    SELECT store_location, product_type, cup_size, count(*) AS lines,
           CAST(sum(transaction_qty) AS BIGINT) AS units,
           CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue
    FROM sized WHERE cup_size IS NOT NULL
    GROUP BY store_location, product_type, cup_size
), t AS (
    SELECT *, CAST(sum(units) OVER (PARTITION BY store_location, product_type) AS HUGEINT) AS type_units FROM m
)
SELECT store_location, product_type, cup_size, lines, units, revenue,
       (CASE WHEN type_units = 0 THEN NULL
             ELSE sign(units * 100) * sign(type_units)
                  * ((200 * abs(units * 100::HUGEINT) + abs(type_units)) // (2 * abs(type_units))) END)::DOUBLE / 100
           AS units_share_pct,
       (CASE WHEN lines = 0 THEN NULL
             ELSE sign(units) * ((200 * abs(units::HUGEINT) + lines) // (2 * lines)) END)::DOUBLE / 100
           AS units_per_line
FROM t
