WITH p AS (
    SELECT product_detail, CAST(sum((unit_price * transaction_qty)) AS DECIMAL(38,2)) AS revenue FROM coffee_transactions GROUP BY product_detail
), r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_position FROM p)
SELECT * FROM r WHERE rank_position <= 5
