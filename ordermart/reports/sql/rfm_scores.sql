WITH measures AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(order_id) AS frequency,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS monetary
    FROM customer_orders
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
