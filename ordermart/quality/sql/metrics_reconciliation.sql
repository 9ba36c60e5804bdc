WITH published AS (
    SELECT *, count(*) OVER (PARTITION BY metric_date) AS copies
    FROM daily_sales_metrics
    QUALIFY row_number() OVER (
        PARTITION BY metric_date ORDER BY total_orders, revenue, avg_order_value) = 1
)
SELECT coalesce(p.metric_date, e.metric_date) AS metric_date,
       coalesce(copies, 0) AS published_rows,
       p.total_orders AS published_orders,
       p.revenue AS published_revenue,
       p.avg_order_value AS published_avg,
       e.total_orders AS expected_orders,
       e.revenue AS expected_revenue,
       e.avg_order_value AS expected_avg,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN in_fact IS NULL THEN 'orphaned'
            WHEN copies > 1 THEN 'repeated'
            WHEN p.total_orders IS DISTINCT FROM e.total_orders
                 OR p.revenue IS DISTINCT FROM e.revenue
                 OR p.avg_order_value IS DISTINCT FROM e.avg_order_value THEN 'stale'
            ELSE 'current' END AS state,
       published_rows > 1 OR (published_rows = 1 AND p.metric_date IS NULL) AS key_fault
FROM published p
FULL JOIN (SELECT *, true AS in_fact FROM fact_metrics) e
    ON p.metric_date IS NOT DISTINCT FROM e.metric_date
