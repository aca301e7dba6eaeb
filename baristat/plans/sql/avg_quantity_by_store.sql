SELECT store_location, (CASE WHEN (count(transaction_qty)) = 0 THEN NULL ELSE sign((sum(transaction_qty))::HUGEINT) * sign((count(transaction_qty))::HUGEINT) * ((200 * abs((sum(transaction_qty))::HUGEINT) + abs((count(transaction_qty))::HUGEINT)) // (2 * abs((count(transaction_qty))::HUGEINT))) END)::DOUBLE / 100 AS avg_item_qty
FROM coffee_transactions GROUP BY store_location
