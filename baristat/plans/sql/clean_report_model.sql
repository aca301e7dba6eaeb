WITH spellings AS (
    SELECT store_id, store_location, count(*) AS n FROM coffee_transactions GROUP BY ALL
), stores AS (
    SELECT store_id, store_location FROM spellings
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY n DESC, encode(store_location)) = 1
), votes AS (
    SELECT product_id, 1 AS part, product_category AS name, count(*) AS n FROM coffee_transactions GROUP BY ALL
    UNION ALL SELECT product_id, 2, product_type, count(*) FROM coffee_transactions WHERE product_type IS NOT NULL GROUP BY ALL
    UNION ALL SELECT product_id, 3, product_detail, count(*) FROM coffee_transactions GROUP BY ALL
), best AS (
    SELECT product_id, part, name FROM votes
    QUALIFY row_number() OVER (PARTITION BY product_id, part ORDER BY n DESC, encode(name)) = 1
)
SELECT t.transaction_id, t.transaction_date, t.transaction_time, t.transaction_qty, t.store_id, s.store_location,
       t.product_id, t.unit_price, c.name AS product_category, y.name AS product_type, d.name AS product_detail
FROM coffee_transactions t
JOIN stores s USING (store_id)
LEFT JOIN best c ON c.product_id = t.product_id AND c.part = 1
LEFT JOIN best y ON y.product_id = t.product_id AND y.part = 2
LEFT JOIN best d ON d.product_id = t.product_id AND d.part = 3
