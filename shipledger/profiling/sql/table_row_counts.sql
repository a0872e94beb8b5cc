SELECT 'raw_lineitem' AS table_name, count(*) AS row_count FROM raw_lineitem
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_supplier', count(*) FROM raw_supplier
UNION ALL SELECT 'raw_nation', count(*) FROM raw_nation
UNION ALL SELECT 'raw_region', count(*) FROM raw_region
ORDER BY table_name
