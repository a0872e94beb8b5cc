SELECT l_suppkey AS supplier_key, count(*) AS line_items,
       count(*) FILTER (l_receiptdate IS NULL) AS open_lines,
       count(*) FILTER (l_receiptdate > l_commitdate) AS late_shipments,
       coalesce(sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount)), 0) AS net_revenue
FROM (${changed_lineitem})
WHERE l_suppkey IS NOT NULL
GROUP BY ALL
