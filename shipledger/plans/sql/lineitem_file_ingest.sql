SELECT record_id, file_name,
       fields[1]::BIGINT AS l_orderkey, fields[2]::BIGINT AS l_partkey, fields[3]::BIGINT AS l_suppkey,
       fields[4]::INTEGER AS l_linenumber,
       fields[5]::DECIMAL(18, 2) AS l_quantity, fields[6]::DECIMAL(18, 2) AS l_extendedprice,
       fields[7]::DECIMAL(18, 2) AS l_discount, fields[8]::DECIMAL(18, 2) AS l_tax,
       fields[9] AS l_returnflag, fields[10] AS l_linestatus,
       fields[11]::DATE AS l_shipdate, fields[12]::DATE AS l_commitdate, fields[13]::DATE AS l_receiptdate,
       fields[14] AS l_shipinstruct, fields[15] AS l_shipmode, fields[16] AS l_comment
FROM (${file_fields})
WHERE outcome = 'accepted'
