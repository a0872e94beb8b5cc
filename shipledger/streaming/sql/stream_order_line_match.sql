SELECT line.change_id AS line_change_id, placed.change_id AS order_change_id,
       l_orderkey AS order_key, l_suppkey AS supplier_key, o_custkey AS customer_key,
       (epoch_us(line.changed_at) - epoch_us(placed.changed_at)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT * FROM lineitem_changes WHERE op = 'I') AS line
LEFT JOIN (SELECT DISTINCT * FROM orders_changes WHERE op = 'I') AS placed
    ON l_orderkey = o_orderkey AND abs(epoch_us(line.changed_at) - epoch_us(placed.changed_at)) <= 3600e6
