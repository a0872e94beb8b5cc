SELECT count(*) AS lineitem_rows, count_if(o_orderkey IS NULL)::BIGINT AS unmatched_order_rows,
       unmatched_order_rows / lineitem_rows AS unmatched_order_ratio
FROM raw_lineitem LEFT JOIN raw_orders ON l_orderkey = o_orderkey
