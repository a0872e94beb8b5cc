SELECT count(*) AS supplier_rows,
       count_if(n_nationkey IS NULL)::BIGINT AS unmatched_nation_rows,
       count_if(r_regionkey IS NULL)::BIGINT AS unmatched_region_rows
FROM raw_supplier
LEFT JOIN raw_nation ON s_nationkey = n_nationkey
LEFT JOIN raw_region ON n_regionkey = r_regionkey
