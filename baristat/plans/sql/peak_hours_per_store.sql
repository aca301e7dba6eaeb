WITH h AS (
    SELECT store_location, (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) AS hour, count(transaction_id) AS records
    FROM coffee_transactions WHERE (CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AND CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 THEN CAST(split_part(transaction_time, ':', 1) AS INTEGER) END) IS NOT NULL GROUP BY store_location, hour
), r AS (
    SELECT store_location, hour, records,
           CAST(rank() OVER (PARTITION BY store_location ORDER BY records DESC) AS INTEGER) AS rank_position,
           (CASE WHEN (sum(records) OVER (PARTITION BY store_location)) = 0 THEN NULL ELSE sign((records * 100)::HUGEINT) * sign((sum(records) OVER (PARTITION BY store_location))::HUGEINT) * ((200 * abs((records * 100)::HUGEINT) + abs((sum(records) OVER (PARTITION BY store_location))::HUGEINT)) // (2 * abs((sum(records) OVER (PARTITION BY store_location))::HUGEINT))) END)::DOUBLE / 100 AS share_pct
    FROM h
)
SELECT * FROM r WHERE rank_position <= 3
