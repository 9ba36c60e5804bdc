SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, quarter, month,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (is_weekend), 0)::DECIMAL(22, 2) AS weekend_revenue
FROM fact_orders LEFT JOIN dim_date ON date_key = order_date
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
