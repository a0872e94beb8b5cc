SELECT count(*) AS lineitem_rows, count_if(s_suppkey IS NULL)::BIGINT AS unmatched_supplier_rows,
       unmatched_supplier_rows / lineitem_rows AS unmatched_supplier_ratio
FROM raw_lineitem LEFT JOIN raw_supplier ON l_suppkey = s_suppkey
