SELECT DISTINCT * FROM lineitem_changes
