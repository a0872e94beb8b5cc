SELECT * EXCLUDE (n), (sum(n) OVER line)::BIGINT AS copies, count(*) OVER line AS versions
FROM (SELECT *, count(*) AS n FROM raw_lineitem GROUP BY ALL)
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
WINDOW line AS (PARTITION BY l_orderkey, l_linenumber)
-- DuckDB sorts nulls last in either direction.
QUALIFY 1 = row_number() OVER (
    line ORDER BY l_receiptdate DESC, l_partkey DESC, l_suppkey DESC, l_quantity DESC, l_extendedprice DESC,
        l_discount DESC, l_tax DESC, l_returnflag DESC, l_linestatus DESC, l_shipdate DESC, l_commitdate DESC,
        l_shipinstruct DESC, l_shipmode DESC, l_comment DESC
)
