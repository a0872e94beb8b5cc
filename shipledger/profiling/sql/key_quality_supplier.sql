SELECT count_if(s_suppkey IS NULL)::BIGINT AS null_s_suppkey,
       count_if(s_nationkey IS NULL)::BIGINT AS null_s_nationkey,
       count(DISTINCT s_suppkey) AS distinct_s_suppkey, count(*) AS supplier_row_count
FROM raw_supplier
