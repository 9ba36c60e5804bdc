SELECT * EXCLUDE (partition_date) FROM loadable_lake
