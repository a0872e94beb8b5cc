-- The control totals of the seven datasets.
SELECT dataset, split_part(dataset, '_', 1) AS layer, column_count, row_count,
       if(dataset = 'bronze_orders', 'Bronze ingestion of raw_orders', NULL) AS description,
       lines::BIGINT AS line_items, gross::DECIMAL(38, 2) AS gross_revenue, net AS net_revenue
FROM (
    SELECT 'bronze_lineitem' AS dataset, 16 AS column_count, count(*) AS row_count,
           count(*) AS lines, sum(gross_revenue) AS gross, sum(net_revenue) AS net
    FROM (${line_measures})
    UNION ALL SELECT 'bronze_orders', 9, count(*), NULL, NULL, NULL FROM raw_orders
    UNION ALL SELECT 'bronze_supplier', 7, count(*), NULL, NULL, NULL FROM raw_supplier
    UNION ALL SELECT 'bronze_nation', 4, count(*), NULL, NULL, NULL FROM raw_nation
    UNION ALL SELECT 'bronze_region', 3, count(*), NULL, NULL, NULL FROM raw_region
    UNION ALL
    SELECT 'silver_line_facts', 29, count(*), count(*), sum(gross_revenue), sum(net_revenue)
    FROM (${silver_line_facts})
    UNION ALL
    SELECT 'gold_supplier_rollup', 16, count(*), sum(total_line_items), sum(gross_revenue), sum(net_revenue)
    FROM (${gold_supplier_rollup})
)
