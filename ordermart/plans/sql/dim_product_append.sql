SELECT * FROM dim_product
UNION ALL
SELECT product_id, (mean_cents(price))::DECIMAL(10, 2)
FROM valid_staging ANTI JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
