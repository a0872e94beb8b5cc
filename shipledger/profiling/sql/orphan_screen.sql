SELECT l_orderkey AS order_key, count(*) AS line_count
FROM raw_lineitem ANTI JOIN raw_orders ON l_orderkey = o_orderkey
WHERE l_orderkey IS NOT NULL
GROUP BY ALL
