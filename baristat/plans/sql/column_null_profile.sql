SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, count(DISTINCT transaction_id) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, count(DISTINCT transaction_date) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'transaction_time' AS column_name, count(*) FILTER (WHERE transaction_time IS NULL) AS null_count, count(DISTINCT transaction_time) AS distinct_values, CAST(count(*) FILTER (WHERE transaction_time IS NOT NULL AND transaction_time <> '' AND regexp_replace(transaction_time, '^\s+|\s+$', '', 'g') <> transaction_time) AS BIGINT) AS padded_count, CAST(count(*) FILTER (WHERE transaction_time = '') AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'transaction_qty' AS column_name, count(*) FILTER (WHERE transaction_qty IS NULL) AS null_count, count(DISTINCT transaction_qty) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_count, count(DISTINCT store_id) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'store_location' AS column_name, count(*) FILTER (WHERE store_location IS NULL) AS null_count, count(DISTINCT store_location) AS distinct_values, CAST(count(*) FILTER (WHERE store_location IS NOT NULL AND store_location <> '' AND regexp_replace(store_location, '^\s+|\s+$', '', 'g') <> store_location) AS BIGINT) AS padded_count, CAST(count(*) FILTER (WHERE store_location = '') AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_count, count(DISTINCT unit_price) AS distinct_values, CAST(NULL AS BIGINT) AS padded_count, CAST(NULL AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS null_count, count(DISTINCT product_category) AS distinct_values, CAST(count(*) FILTER (WHERE product_category IS NOT NULL AND product_category <> '' AND regexp_replace(product_category, '^\s+|\s+$', '', 'g') <> product_category) AS BIGINT) AS padded_count, CAST(count(*) FILTER (WHERE product_category = '') AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'product_type' AS column_name, count(*) FILTER (WHERE product_type IS NULL) AS null_count, count(DISTINCT product_type) AS distinct_values, CAST(count(*) FILTER (WHERE product_type IS NOT NULL AND product_type <> '' AND regexp_replace(product_type, '^\s+|\s+$', '', 'g') <> product_type) AS BIGINT) AS padded_count, CAST(count(*) FILTER (WHERE product_type = '') AS BIGINT) AS empty_count FROM coffee_transactions
UNION ALL
SELECT 'product_detail' AS column_name, count(*) FILTER (WHERE product_detail IS NULL) AS null_count, count(DISTINCT product_detail) AS distinct_values, CAST(count(*) FILTER (WHERE product_detail IS NOT NULL AND product_detail <> '' AND regexp_replace(product_detail, '^\s+|\s+$', '', 'g') <> product_detail) AS BIGINT) AS padded_count, CAST(count(*) FILTER (WHERE product_detail = '') AS BIGINT) AS empty_count FROM coffee_transactions
