-- The orders after their feed: a key's last change is its only row, unless that is a delete.
SELECT * FROM raw_orders ANTI JOIN orders_changes USING (o_orderkey)
UNION ALL
SELECT COLUMNS('^o_') FROM orders_changes
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
