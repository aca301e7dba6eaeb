SELECT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id, unit_price, product_category, product_type, product_detail FROM coffee_transactions
WHERE transaction_date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
