-- DuckDB's type names are translated to Spark's.
SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name IN ('raw_lineitem', 'raw_orders', 'raw_supplier', 'raw_nation', 'raw_region')
