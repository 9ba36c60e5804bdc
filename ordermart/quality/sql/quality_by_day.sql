WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM fact_orders
),
counted AS (SELECT *, count(order_id) OVER (PARTITION BY order_id) AS copies FROM fact_orders)
SELECT order_date,
       count(copies) AS row_count,
       count(*) FILTER (copies = 0) AS null_ids,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       count(*) FILTER (total_amount <= 0) AS non_positive,
       row_count > 0 AND null_ids = 0 AND duplicate_rows = 0 AS passed
FROM days LEFT JOIN counted USING (order_date)
GROUP BY order_date
