-- One row per child and per parent on each link. Only a parent has a version: its whole row as text.
WITH sides AS (
    SELECT 'l_orderkey' AS link, l_orderkey AS key_value, NULL::VARCHAR AS version FROM raw_lineitem
    UNION ALL SELECT 'l_orderkey', o_orderkey, parent::VARCHAR FROM raw_orders AS parent
    UNION ALL SELECT 'l_suppkey', l_suppkey, NULL FROM raw_lineitem
    UNION ALL SELECT 'l_suppkey', s_suppkey, parent::VARCHAR FROM raw_supplier AS parent
    UNION ALL SELECT 's_nationkey', s_nationkey, NULL FROM raw_supplier
    UNION ALL SELECT 's_nationkey', n_nationkey, parent::VARCHAR FROM raw_nation AS parent
    UNION ALL SELECT 'n_regionkey', n_regionkey, NULL FROM raw_nation
    UNION ALL SELECT 'n_regionkey', r_regionkey, parent::VARCHAR FROM raw_region AS parent
)
SELECT link, key_value,
       CASE WHEN count(version) = 0 THEN 'missing' WHEN count(version) > 1 THEN 'repeated'
            WHEN count(*) = 1 THEN 'unused' END AS issue,
       count(*) - count(version) AS child_rows, count(version) AS parent_rows,
       count(DISTINCT version) AS parent_versions
FROM sides
WHERE key_value IS NOT NULL
GROUP BY link, key_value
HAVING issue IS NOT NULL
