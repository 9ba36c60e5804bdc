SELECT * FROM fact_metrics
