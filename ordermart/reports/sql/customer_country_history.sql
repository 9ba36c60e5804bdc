WITH sightings AS (
    SELECT customer_id, order_time, min(country) AS country
    FROM valid_lake
    WHERE customer_id IS NOT NULL AND country IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
),
moves AS (
    FROM sightings
    QUALIFY country IS DISTINCT FROM
        lag(country) OVER (PARTITION BY customer_id ORDER BY order_time)
)
SELECT customer_id, (row_number() OVER life)::INT AS version, country, order_time AS valid_from,
       lead(order_time) OVER life AS valid_to
FROM moves
WINDOW life AS (PARTITION BY customer_id ORDER BY order_time)
