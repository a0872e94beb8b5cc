-- A subset is a number whose set bits are the columns that it leaves out.
WITH grouped AS (
    SELECT grouping(l_orderkey, l_linenumber, l_suppkey, l_partkey, l_shipdate) AS subset, count(*) AS n
    FROM raw_lineitem
    GROUP BY CUBE (l_orderkey, l_linenumber, l_suppkey, l_partkey, l_shipdate)
    HAVING n > 0
)
SELECT concat_ws(',', if(subset & 16 = 0, 'l_orderkey', NULL), if(subset & 8 = 0, 'l_linenumber', NULL),
                 if(subset & 4 = 0, 'l_suppkey', NULL), if(subset & 2 = 0, 'l_partkey', NULL),
                 if(subset & 1 = 0, 'l_shipdate', NULL)) AS grain,
       count(n) AS group_count, count(*) FILTER (n > 1) AS multi_line_groups, coalesce(max(n), 0) AS max_lines
FROM range(31) AS subsets(subset) LEFT JOIN grouped USING (subset)
GROUP BY subset
