WITH RECURSIVE weekly AS (
    SELECT product_id, date_trunc('week', order_date)::DATE AS week_start,
           sum(quantity)::BIGINT AS units
    FROM fact_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
levels (product_id, week_start, units, demand_level) AS (
    SELECT product_id, min(week_start), arg_min(units, week_start),
           arg_min(units, week_start)::DOUBLE
    FROM weekly
    GROUP BY product_id
    UNION ALL
    SELECT l.product_id, l.week_start + 7, coalesce(w.units, 0),
           0.3 * coalesce(w.units, 0)::DOUBLE + 0.7 * l.demand_level
    FROM levels l
    LEFT JOIN weekly w ON w.product_id = l.product_id AND w.week_start = l.week_start + 7
    WHERE l.week_start < (SELECT max(week_start) FROM weekly)
)
SELECT * FROM levels
