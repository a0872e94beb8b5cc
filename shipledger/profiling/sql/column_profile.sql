-- Every cell as text, counted per column and value. Column names do not repeat between the tables.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_lineitem) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_supplier) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_nation) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_region) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       if(data_type = 'string', coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
       if(data_type = 'string', max(length(value)), NULL)::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (${schema_report})
LEFT JOIN (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY table_name, column_name, data_type
