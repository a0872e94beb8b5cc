SELECT l_suppkey, l_orderkey, l_shipdate, count(*) AS line_items_in_grain FROM raw_lineitem GROUP BY ALL
