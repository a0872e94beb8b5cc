-- Every shipment with the outcome that the classifier learns and predicts.
SELECT l_suppkey AS supplier_key, l_orderkey AS order_key, l_shipdate AS ship_date,
       bool_or(l_receiptdate > l_commitdate)::INTEGER AS is_late
FROM raw_lineitem
WHERE l_suppkey IS NOT NULL AND l_orderkey IS NOT NULL AND l_shipdate IS NOT NULL
GROUP BY ALL
