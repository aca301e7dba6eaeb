WITH once AS (
    SELECT * FROM register_export
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
), t AS (
    SELECT source_file, line_no,
           regexp_replace(transaction_id, '^\s+|\s+$', '', 'g') AS transaction_id,
           regexp_replace(transaction_date, '^\s+|\s+$', '', 'g') AS transaction_date,
           regexp_replace(transaction_time, '^\s+|\s+$', '', 'g') AS transaction_time,
           regexp_replace(transaction_qty, '^\s+|\s+$', '', 'g') AS transaction_qty,
           regexp_replace(store_id, '^\s+|\s+$', '', 'g') AS store_id,
           regexp_replace(store_location, '^\s+|\s+$', '', 'g') AS store_location,
           regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id,
           regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS unit_price,
           regexp_replace(product_category, '^\s+|\s+$', '', 'g') AS product_category,
           regexp_replace(product_type, '^\s+|\s+$', '', 'g') AS product_type,
           regexp_replace(product_detail, '^\s+|\s+$', '', 'g') AS product_detail
    FROM once
), checked AS (
    SELECT *,
           CASE
             WHEN NOT coalesce(regexp_full_match(transaction_id, '[0-9]+') AND TRY_CAST(transaction_id AS BIGINT) IS NOT NULL, false)
               THEN 'bad_transaction_id'
             WHEN NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(transaction_date AS DATE) IS NOT NULL, false)
               THEN 'bad_transaction_date'
             WHEN NOT coalesce(regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23, false)
               THEN 'bad_transaction_time'
             WHEN NOT coalesce(regexp_full_match(transaction_qty, '[0-9]+') AND TRY_CAST(transaction_qty AS INTEGER) >= 1, false)
               THEN 'bad_transaction_qty'
             WHEN NOT coalesce(regexp_full_match(store_id, '[0-9]+') AND TRY_CAST(store_id AS INTEGER) IS NOT NULL, false)
               THEN 'bad_store_id'
             WHEN NOT coalesce(regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS INTEGER) IS NOT NULL, false)
               THEN 'bad_product_id'
             WHEN NOT coalesce(regexp_full_match(unit_price, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(unit_price AS DECIMAL(12,2)) IS NOT NULL, false)
               THEN 'bad_unit_price'
             WHEN NOT ((coalesce(store_location, '') <> '' AND NOT coalesce(regexp_matches(store_location, '[\r\n"]'), false)) AND (coalesce(product_category, '') <> '' AND NOT coalesce(regexp_matches(product_category, '[\r\n"]'), false)) AND (coalesce(product_type, '') <> '' AND NOT coalesce(regexp_matches(product_type, '[\r\n"]'), false)) AND (coalesce(product_detail, '') <> '' AND NOT coalesce(regexp_matches(product_detail, '[\r\n"]'), false)))
               THEN 'bad_text'
           END AS reason
    FROM t
)
SELECT source_file, line_no, CAST(transaction_id AS BIGINT) AS transaction_id,
       CAST(transaction_date AS DATE) AS transaction_date, transaction_time,
       CAST(transaction_qty AS INTEGER) AS transaction_qty, CAST(store_id AS INTEGER) AS store_id,
       store_location, CAST(product_id AS INTEGER) AS product_id,
       CAST(unit_price AS DECIMAL(12,2)) AS unit_price, product_category, product_type, product_detail
FROM checked WHERE reason IS NULL
