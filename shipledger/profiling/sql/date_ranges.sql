SELECT min(l_shipdate) AS min_shipdate, max(l_shipdate) AS max_shipdate,
       min(l_commitdate) AS min_commitdate, max(l_commitdate) AS max_commitdate,
       min(l_receiptdate) AS min_receiptdate, max(l_receiptdate) AS max_receiptdate
FROM raw_lineitem
