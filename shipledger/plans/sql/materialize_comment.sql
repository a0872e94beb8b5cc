SELECT 'bronze_orders' AS dataset, 'Bronze ingestion of raw_orders' AS description, count(*) AS row_count
FROM raw_orders
