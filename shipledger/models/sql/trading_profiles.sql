-- The features by which suppliers are segmented.
SELECT l_suppkey AS supplier_key,
       avg((l_receiptdate > l_commitdate)::INTEGER) AS late_rate,
       avg(l_discount) FILTER (l_discount BETWEEN 0 AND 1) AS average_discount,
       count(*) FILTER (l_returnflag = 'R') / count(*) AS return_rate,
       avg(l_quantity) AS average_quantity
FROM raw_lineitem
WHERE l_suppkey IS NOT NULL
GROUP BY l_suppkey
HAVING count(*) >= 20
