-- The order lines after their feed: a key's last change is its only row, unless that is a delete.
SELECT * FROM raw_lineitem ANTI JOIN lineitem_changes USING (l_orderkey, l_linenumber)
UNION ALL
SELECT COLUMNS('^l_') FROM lineitem_changes
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'D'
