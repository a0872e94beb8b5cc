-- Every two integer columns of different tables, compared by the counts of their values.
WITH cells AS (
    SELECT 'raw_lineitem' AS tab, * FROM (UNPIVOT (SELECT COLUMNS('key|linenumber')::BIGINT FROM raw_lineitem) ON *)
    UNION ALL SELECT 'raw_orders', * FROM (UNPIVOT (SELECT COLUMNS('key|shippriority')::BIGINT FROM raw_orders) ON *)
    UNION ALL SELECT 'raw_supplier', * FROM (UNPIVOT (SELECT COLUMNS('key') FROM raw_supplier) ON *)
    UNION ALL SELECT 'raw_nation', * FROM (UNPIVOT (SELECT COLUMNS('key') FROM raw_nation) ON *)
    UNION ALL SELECT 'raw_region', * FROM (UNPIVOT (SELECT COLUMNS('key') FROM raw_region) ON *)
),
counts AS (
    SELECT tab, name, value, count(*) AS n, count(*) OVER own AS all_values, sum(count(*)) OVER own AS all_rows
    FROM cells
    GROUP BY tab, name, value
    WINDOW own AS (PARTITION BY tab, name)
)
SELECT child.tab AS child_table, child.name AS child_column, parent.tab AS parent_table, parent.name AS parent_column,
       count(*) AS shared_values,
       sum(child.n) / max(child.all_rows) AS match_rate,
       count(*) / max(parent.all_values) AS parent_coverage,
       max(parent.all_values) / max(parent.all_rows) AS parent_uniqueness,
       sum(child.n * parent.n)::BIGINT AS joined_rows
FROM counts AS child JOIN counts AS parent ON child.value = parent.value AND child.tab <> parent.tab
GROUP BY ALL
