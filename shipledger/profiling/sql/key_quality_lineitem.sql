SELECT count_if(l_orderkey IS NULL)::BIGINT AS null_l_orderkey,
       count_if(l_suppkey IS NULL)::BIGINT AS null_l_suppkey,
       count_if(l_shipdate IS NULL)::BIGINT AS null_l_shipdate,
       count(DISTINCT l_orderkey || ' ' || l_suppkey || ' ' || l_shipdate) AS distinct_target_grain_keys
FROM raw_lineitem
