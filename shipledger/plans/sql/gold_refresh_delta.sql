-- The rows that only one of the two states of gold has, paired by key.
WITH earlier AS (${gold_supplier_rollup}), later AS (${changed_supplier_rollup}),
differing AS (
    SELECT *, false AS is_new FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, true FROM (FROM later EXCEPT FROM earlier)
)
SELECT supplier_key, order_key, ship_date, nation_key, region_key,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change_type,
       max(total_line_items) FILTER (NOT is_new) AS old_line_items,
       max(total_line_items) FILTER (is_new) AS new_line_items,
       max(net_revenue) FILTER (NOT is_new) AS old_net_revenue,
       max(net_revenue) FILTER (is_new) AS new_net_revenue,
       max(late_shipments) FILTER (NOT is_new) AS old_late_shipments,
       max(late_shipments) FILTER (is_new) AS new_late_shipments
FROM differing
GROUP BY ALL
