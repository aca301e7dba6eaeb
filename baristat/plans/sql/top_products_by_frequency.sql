WITH p AS (
    SELECT product_detail, count(transaction_id) AS records FROM coffee_transactions GROUP BY product_detail
), r AS (SELECT *, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank_position FROM p)
SELECT * FROM r WHERE rank_position <= 5
