-- Every supplier's share of a dated order, with the days that the regression learns and predicts.
SELECT l_suppkey AS supplier_key, l_orderkey AS order_key, min(o_orderdate) AS order_date,
       if(bool_and(l_receiptdate IS NOT NULL) AND max(l_receiptdate) >= order_date,
          max(l_receiptdate) - order_date, NULL)::INTEGER AS actual_days
FROM raw_lineitem JOIN raw_orders ON l_orderkey = o_orderkey
WHERE l_suppkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY l_suppkey, l_orderkey
