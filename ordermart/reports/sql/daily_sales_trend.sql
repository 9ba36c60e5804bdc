WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_orders
),
series AS (
    SELECT day, count(order_id) AS total_orders,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM days LEFT JOIN fact_orders ON order_date = day
    GROUP BY day
)
SELECT s.day AS metric_date, s.total_orders, s.revenue,
       (mean_cents(w.revenue))::DECIMAL(22, 2) AS revenue_7d_avg,
       (sum(s.revenue) OVER (ORDER BY s.day))::DECIMAL(24, 2) AS revenue_to_date,
       (s.revenue - lag(s.revenue, 7) OVER (ORDER BY s.day))::DECIMAL(24, 2) AS week_change
FROM series s JOIN series w ON w.day BETWEEN s.day - 6 AND s.day
GROUP BY s.day, s.total_orders, s.revenue
