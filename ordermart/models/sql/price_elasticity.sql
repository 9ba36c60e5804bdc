WITH lines AS (
    SELECT product_id, count(*) AS row_count,
           regr_slope(ln(quantity), ln(price)) AS slope,
           regr_intercept(ln(quantity), ln(price)) AS height
    FROM fact_orders
    WHERE product_id IS NOT NULL AND price > 0 AND quantity > 0
    GROUP BY product_id
    HAVING count(DISTINCT price) > 1
)
SELECT product_id, row_count,
       if(abs(slope) < 1e-6, 0, slope) AS elasticity,
       if(abs(height) < 1e-6, 0, height) AS intercept
FROM lines
