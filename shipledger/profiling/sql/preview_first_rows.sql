SELECT * FROM (${supplier_performance_preview})
ORDER BY supplier_key, order_key NULLS LAST, ship_date NULLS LAST, nation_key, region_key
LIMIT 100
