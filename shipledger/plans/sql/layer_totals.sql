-- What silver, gold and the quarantine hold, per nation.
SELECT dataset, nation_key, count(*) AS row_count, sum(revenue)::DECIMAL(38,8) AS net_revenue,
       sum(late)::BIGINT AS late_shipments
FROM (
    SELECT 'silver_line_facts', nation_key, net_revenue::DECIMAL(38,8), late_flag FROM (${silver_line_facts})
    UNION ALL
    SELECT 'gold_supplier_rollup', nation_key, net_revenue, late_shipments FROM (${gold_supplier_rollup})
    UNION ALL
    SELECT 'dropped_line_quarantine', NULL, (l_extendedprice::DECIMAL(19,2) * (1 - l_discount))::DECIMAL(38,8),
           coalesce(l_receiptdate > l_commitdate, false)::INTEGER
    FROM (${dropped_line_quarantine})
) AS stored (dataset, nation_key, revenue, late)
GROUP BY ALL
