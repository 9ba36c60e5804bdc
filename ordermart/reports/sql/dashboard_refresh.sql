WITH totals AS (
    SELECT coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue,
           coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
           (mean_cents(avg_order_value))::DECIMAL(10, 2) AS avg_order_value,
           count(*) AS days_of_data
    FROM fact_metrics
)
SELECT *,
       (sign(total_revenue) * 0.01
        * ((abs(total_revenue * 200)::HUGEINT + total_orders)
           // nullif(2 * total_orders, 0))::DECIMAL(26, 0))::DECIMAL(24, 2) AS revenue_per_order
FROM totals
