SELECT store_location, (CASE WHEN (count(transaction_qty)) = 0 THEN NULL ELSE sign((sum(transaction_qty))::HUGEINT) * sign((count(transaction_qty))::HUGEINT) * ((200 * abs((sum(transaction_qty))::HUGEINT) + abs((count(transaction_qty))::HUGEINT)) // (2 * abs((count(transaction_qty))::HUGEINT))) END)::DOUBLE / 100 AS avg_item_qty, (CASE WHEN (count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100) = 0 THEN NULL ELSE sign((sum(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)))::HUGEINT) * sign((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT) * ((200 * abs((sum(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)))::HUGEINT) + abs((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT)) // (2 * abs((count(CAST((unit_price * transaction_qty) * 100 AS HUGEINT)) * 100)::HUGEINT))) END)::DOUBLE / 100 AS avg_transaction_value
FROM coffee_transactions GROUP BY store_location
