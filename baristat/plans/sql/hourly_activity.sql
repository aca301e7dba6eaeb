SELECT store_location, (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) AS hour, count(transaction_id) AS records
FROM coffee_transactions WHERE (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) IS NOT NULL GROUP BY store_location, hour
