SELECT *,
       order_id IS NULL AS null_id,
       order_date IS NULL AS null_date,
       coalesce(total_amount <= 0, false) AS non_positive,
       total_amount IS DISTINCT FROM price::DECIMAL(38, 2) * quantity AS wrong_total
FROM fact_orders
WHERE null_id OR null_date OR non_positive OR wrong_total
