-- The suppliers after their feed: a key's last change is its only row, unless that is a delete.
SELECT * FROM raw_supplier ANTI JOIN supplier_changes USING (s_suppkey)
UNION ALL
SELECT COLUMNS('^s_') FROM supplier_changes
QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
