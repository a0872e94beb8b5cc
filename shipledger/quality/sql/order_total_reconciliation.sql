WITH compared AS (
    SELECT o_orderkey, o_totalprice, count(l_orderkey) AS line_count, count(billed) AS priced, sum(billed) AS line_total
    FROM (SELECT DISTINCT o_orderkey, o_totalprice FROM raw_orders WHERE o_orderkey IS NOT NULL)
    LEFT JOIN (
        SELECT l_orderkey, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) * (1 + l_tax) AS billed FROM raw_lineitem
    ) ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT o_orderkey, o_totalprice,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN o_totalprice IS NULL OR priced < line_count THEN 'incomplete'
            WHEN abs(o_totalprice - line_total) > 0.01 THEN 'mismatch' END AS issue,
       line_count, line_total, o_totalprice - line_total AS difference
FROM compared
WHERE issue IS NOT NULL
