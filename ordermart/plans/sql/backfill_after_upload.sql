WITH ten_days AS (
    FROM current_files
    WHERE partition_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-10'
    QUALIFY count(*) OVER () = 10
)
SELECT o.* EXCLUDE (source, partition_date, uploaded_at)
FROM unbooked_orders o
JOIN ten_days d
  ON o.partition_date = d.partition_date AND o.uploaded_at IS NOT DISTINCT FROM d.uploaded_at
