SELECT * FROM (${grain_counts})
ORDER BY line_items_in_grain DESC, l_suppkey NULLS LAST, l_orderkey NULLS LAST, l_shipdate NULLS LAST
LIMIT 50
