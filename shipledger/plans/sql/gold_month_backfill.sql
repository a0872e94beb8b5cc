-- The last quarter of 2024 comes from the changed sources, and everything else from the snapshot.
SELECT date_trunc('month', ship_date)::DATE AS ship_month, region_key, restated, count(*) AS gold_rows,
       sum(total_line_items)::BIGINT AS total_line_items, sum(net_revenue) AS net_revenue,
       sum(late_shipments)::BIGINT AS late_shipments
FROM (
    SELECT *, false AS restated FROM (${gold_supplier_rollup})
    UNION ALL
    SELECT *, true FROM (${changed_supplier_rollup})
)
WHERE restated = coalesce(ship_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31', false)
GROUP BY ALL
