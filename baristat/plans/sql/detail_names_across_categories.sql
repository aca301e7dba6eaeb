SELECT product_detail, list_sort(list(DISTINCT product_category)) AS categories,
       CAST(count(DISTINCT product_category) AS INTEGER) AS category_count, count(*) AS lines
FROM coffee_transactions GROUP BY product_detail HAVING count(DISTINCT product_category) >= 2
