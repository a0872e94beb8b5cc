-- The counters of the single reports in long form. The ratios are not counters.
SELECT 'table_row_counts' AS report, table_name AS metric, row_count AS value FROM (${table_row_counts})
UNION ALL
SELECT 'key_quality_lineitem', * FROM (${key_quality_lineitem}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'key_quality_orders', * FROM (${key_quality_orders}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'key_quality_supplier', * FROM (${key_quality_supplier}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'key_quality_geography', * FROM (${key_quality_geography}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'fk_lineitem_orders', metric, value
FROM (${fk_lineitem_orders}) UNPIVOT INCLUDE NULLS (value FOR metric IN (lineitem_rows, unmatched_order_rows))
UNION ALL
SELECT 'fk_lineitem_supplier', metric, value
FROM (${fk_lineitem_supplier}) UNPIVOT INCLUDE NULLS (value FOR metric IN (lineitem_rows, unmatched_supplier_rows))
UNION ALL
SELECT 'fk_supplier_geography', * FROM (${fk_supplier_geography}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'grain_summary', * FROM (${grain_summary}) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
