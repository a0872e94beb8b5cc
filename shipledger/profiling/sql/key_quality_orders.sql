SELECT count_if(o_orderkey IS NULL)::BIGINT AS null_o_orderkey,
       count(DISTINCT o_orderkey) AS distinct_o_orderkey, count(*) AS orders_row_count
FROM raw_orders
