WITH m AS (
    SELECT store_location, product_type, product_detail, count(*) AS lines,
           CAST(sum(transaction_qty) AS BIGINT) AS units
    FROM coffee_transactions WHERE transaction_qty IS NOT NULL
    GROUP BY store_location, product_type, product_detail
), t AS (
    SELECT *,
           CAST(sum(lines) OVER (PARTITION BY product_type, product_detail) AS HUGEINT) AS chain_lines,
           CAST(sum(units) OVER (PARTITION BY product_type, product_detail) AS HUGEINT) AS chain_units
    FROM m
), r AS (
    SELECT *, units * chain_lines - lines * chain_units AS extra_n FROM t
)
SELECT store_location, product_type, product_detail, lines, units,
       (sign(units) * ((200 * abs(units::HUGEINT) + lines) // (2 * lines)))::DOUBLE / 100 AS units_per_line,
       (sign(chain_units) * ((200 * abs(chain_units) + chain_lines) // (2 * chain_lines)))::DOUBLE / 100
           AS chain_units_per_line,
       (sign(extra_n) * ((200 * abs(extra_n) + chain_lines) // (2 * chain_lines)))::DOUBLE / 100 AS extra_units
FROM r
