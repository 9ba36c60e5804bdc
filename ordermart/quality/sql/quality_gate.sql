WITH checks (check_order, check_name, severity, observed) AS (
    SELECT 1, 'null_order_ids', 'error', count(*) - count(order_id) FROM fact_orders
    UNION ALL
    SELECT 2, 'duplicate_order_ids', 'error', count(*) FILTER (copies > 1)
    FROM (SELECT order_id, count(*) AS copies FROM fact_orders GROUP BY ALL)
    UNION ALL
    SELECT 3, 'rows_loaded', 'error', count(*) FILTER (order_date = DATE '2026-01-12')
    FROM fact_orders
    UNION ALL
    SELECT 4, 'non_positive_amounts', 'warn', count(*) FILTER (total_amount <= 0) FROM fact_orders
)
SELECT *,
       if(check_order = 3, observed > 0, observed = 0) AS passed,
       check_order IS NOT DISTINCT FROM
           min(check_order) FILTER (severity = 'error' AND NOT passed) OVER () AS stops_run
FROM checks
