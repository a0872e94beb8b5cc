SELECT preview.supplier_key, preview.order_key, preview.ship_date, preview.nation_key, preview.region_key,
       CASE WHEN gold.total_line_items IS NULL THEN 'preview_only'
            WHEN gold.total_line_items <> preview.total_line_items THEN 'line_count'
            WHEN gold.maximum_ship_delay_days IS DISTINCT FROM preview.maximum_ship_delay_days
                OR abs(gold.average_ship_delay_days - preview.average_ship_delay_days) > 1e-9 THEN 'delay'
       END AS difference,
       gold.total_line_items AS gold_line_items, preview.total_line_items AS preview_line_items,
       gold.average_ship_delay_days AS gold_average_delay, preview.average_ship_delay_days AS preview_average_delay,
       gold.maximum_ship_delay_days AS gold_maximum_delay, preview.maximum_ship_delay_days AS preview_maximum_delay
FROM (${supplier_performance_preview}) AS preview
LEFT JOIN (${gold_supplier_rollup}) AS gold
    ON gold.supplier_key = preview.supplier_key AND gold.order_key = preview.order_key
    AND gold.ship_date IS NOT DISTINCT FROM preview.ship_date
    AND gold.nation_key = preview.nation_key AND gold.region_key = preview.region_key
WHERE difference IS NOT NULL
