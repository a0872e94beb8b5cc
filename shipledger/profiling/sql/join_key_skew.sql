WITH sizes AS (
    SELECT 'l_orderkey' AS column_name, l_orderkey AS value, count(*) AS n FROM raw_lineitem GROUP BY ALL
    UNION ALL SELECT 'l_suppkey', l_suppkey, count(*) FROM raw_lineitem GROUP BY ALL
    UNION ALL SELECT 's_nationkey', s_nationkey, count(*) FROM raw_supplier GROUP BY ALL
)
SELECT column_name, (2 ** floor(log2(n)))::BIGINT AS size_class, count(*) AS key_count, sum(n)::BIGINT AS row_count,
       sum(n) / sum(sum(n)) OVER (PARTITION BY column_name) AS row_share,
       first(value ORDER BY n DESC, value) AS largest_key, max(n) AS largest_key_rows
FROM sizes
WHERE value IS NOT NULL
GROUP BY column_name, size_class
