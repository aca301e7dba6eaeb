SELECT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id, unit_price, product_category, product_type, product_detail, (unit_price * transaction_qty) AS line_value, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       CAST(month(transaction_date) AS INTEGER) AS month_number, dayname(transaction_date) AS week_day,
       CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) AS hour
FROM coffee_transactions
