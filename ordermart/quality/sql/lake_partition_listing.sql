WITH keys AS (
    SELECT split_part(object_key, '/', 2) AS folder, object_key, last_modified
    FROM lake_objects
    WHERE regexp_matches(object_key, '^orders/[^/]*/')
)
SELECT folder,
       CASE WHEN folder SIMILAR TO 'date=\d{4}-\d\d-\d\d' AND folder >= 'date=0001'
            THEN try_cast(folder[6:] AS DATE) END AS partition_date,
       count(*) AS objects,
       max(last_modified) AS last_modified,
       CASE WHEN partition_date IS NULL THEN 'malformed'
            WHEN bool_or(object_key = 'orders/' || folder || '/orders.parquet') THEN 'ready'
            ELSE 'no_file' END AS state
FROM keys
GROUP BY folder
