WITH items AS (SELECT DISTINCT customer_id, order_date, product_id FROM customer_orders)
SELECT a.product_id AS product_a, b.product_id AS product_b, NULL::VARCHAR AS product_c,
       count(*) AS baskets
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 5
UNION ALL
SELECT a.product_id, b.product_id, c.product_id, count(*)
FROM items a
JOIN items b USING (customer_id, order_date)
JOIN items c USING (customer_id, order_date)
WHERE a.product_id < b.product_id AND b.product_id < c.product_id
GROUP BY ALL
HAVING count(*) >= 5
