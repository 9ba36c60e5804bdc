WITH prices AS (
    SELECT product_id, count(price) AS priced_rows, (mean_cents(price))::DECIMAL(10, 2) AS avg_price
    FROM fact_orders
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT p.*, k.avg_price AS frozen_price, (p.avg_price - k.avg_price)::DECIMAL(11, 2) AS drift
FROM prices p LEFT JOIN known_products k USING (product_id)
