SELECT product_id, unit_price, count(*) AS lines, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, count(DISTINCT store_id) AS stores
FROM coffee_transactions WHERE unit_price IS NOT NULL GROUP BY product_id, unit_price
