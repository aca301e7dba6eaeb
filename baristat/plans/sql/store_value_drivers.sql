WITH known AS (
    SELECT store_id, product_id, unit_price::DOUBLE AS price, transaction_qty AS qty, (unit_price * transaction_qty)::DOUBLE AS value
    FROM coffee_transactions WHERE unit_price IS NOT NULL AND transaction_qty IS NOT NULL
), chain AS (
    SELECT product_id, avg(value) AS usual_value, CASE WHEN sum(qty) > 0 THEN sum(value) / sum(qty) END AS usual_price
    FROM known GROUP BY ALL
), stores AS (
    SELECT store_id, count(*) AS records, avg(value) AS avg_record_value,
           (SELECT avg(value) FROM known) AS chain_avg_record_value,
           avg(usual_value) AS usual_value, coalesce(sum(qty * (price - usual_price)), 0) / count(*) AS price_effect
    FROM known JOIN chain ON chain.product_id IS NOT DISTINCT FROM known.product_id GROUP BY ALL
)
SELECT store_id, records, avg_record_value, chain_avg_record_value, avg_record_value - chain_avg_record_value AS difference,
       usual_value - chain_avg_record_value AS mix_effect, price_effect,
       avg_record_value - usual_value - price_effect AS quantity_effect
FROM stores
