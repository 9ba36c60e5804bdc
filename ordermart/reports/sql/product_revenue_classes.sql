WITH ranked AS (
    SELECT product_id,
           sum(total_amount)::DECIMAL(22, 2) AS revenue,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(revenue) OVER () AS total
    FROM fact_orders
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT product_id, revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
