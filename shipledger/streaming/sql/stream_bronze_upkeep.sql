-- A first run takes in the whole of each feed.
SELECT 'bronze_lineitem' AS dataset, (SELECT count(*) FROM lineitem_changes) AS delivered_rows,
       count(*) AS stored_rows, sum(l_extendedprice) AS stored_amount
FROM (${changed_lineitem})
UNION ALL
SELECT 'bronze_orders', (SELECT count(*) FROM orders_changes), count(*), sum(o_totalprice) FROM (${changed_orders})
UNION ALL
SELECT 'bronze_supplier', (SELECT count(*) FROM supplier_changes), count(*), sum(s_acctbal) FROM (${changed_supplier})
