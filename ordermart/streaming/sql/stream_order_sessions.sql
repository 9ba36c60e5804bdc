WITH gaps AS (
    SELECT *, epoch(order_time)
              - lag(epoch(order_time)) OVER (PARTITION BY customer_id ORDER BY order_time) AS gap
    FROM valid_lake
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY customer_id ORDER BY order_time)
                  AS session_no
    FROM gaps
)
SELECT customer_id, min(order_time) AS session_start, max(order_time) AS session_end,
       count(order_id) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM numbered
GROUP BY customer_id, session_no
