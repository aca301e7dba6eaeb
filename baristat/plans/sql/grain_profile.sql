SELECT count(*) AS row_count,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_id_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT transaction_id FROM coffee_transactions WHERE transaction_id IS NOT NULL
                              GROUP BY transaction_id HAVING count(*) >= 2)) AS ids_on_several_rows,
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id, unit_price, product_category, product_type, product_detail FROM coffee_transactions)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id, unit_price, product_category, product_type, product_detail FROM coffee_transactions)) AS repeated_row_copies,
       min(transaction_date) AS min_date, max(transaction_date) AS max_date
FROM coffee_transactions
