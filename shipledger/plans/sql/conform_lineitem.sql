-- Order lines under their business names. Only the two rates change their type.
SELECT l_orderkey AS order_key, l_suppkey AS supplier_key,
       l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
       l_quantity AS quantity, l_extendedprice AS extended_price,
       l_discount::DECIMAL(10, 6) AS discount_rate, l_tax::DECIMAL(10, 6) AS tax_rate,
       l_returnflag AS return_flag, l_linestatus AS line_status,
       l_shipinstruct AS ship_instruct, l_shipmode AS ship_mode
FROM raw_lineitem
