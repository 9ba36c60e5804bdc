WITH aged AS (
    SELECT customer_id, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           date_diff('month', cohort_month, order_date) AS months_since,
           date_diff('month', cohort_month, max(order_date) OVER ()) AS cohort_age
    FROM customer_orders
),
grid AS (
    SELECT cohort_month, unnest(generate_series(0, max(cohort_age)))::INT AS months_since,
           count(DISTINCT customer_id) AS cohort_size
    FROM aged
    GROUP BY cohort_month
)
SELECT cohort_month, grid.months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM grid LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, grid.months_since, cohort_size
