SELECT order_date,
       (row_number() OVER (PARTITION BY order_date
                           ORDER BY sum(total_amount) DESC, product_id))::INT AS revenue_rank,
       product_id,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM valid_lake
WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
GROUP BY order_date, product_id
QUALIFY revenue_rank <= 10
