SELECT 'store' AS dimension, store_location AS member, sum(unit_price * transaction_qty) AS revenue
FROM coffee_transactions GROUP BY ALL
UNION ALL
SELECT 'category', product_category, sum(unit_price * transaction_qty) FROM coffee_transactions GROUP BY ALL
ORDER BY dimension, revenue DESC, member
