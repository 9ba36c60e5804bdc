WITH sales AS (
    SELECT country, date_trunc('month', order_date)::DATE AS month_start, product_id,
           sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM fact_orders LEFT JOIN known_customers USING (customer_id)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT country, month_start,
       (row_number() OVER (PARTITION BY country, month_start
                           ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
       product_id, revenue
FROM sales
QUALIFY revenue_rank <= 10
