-- m is the number of facts that a line yields.
WITH lines AS (
    SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, coalesce(l_extendedprice, 0)::DECIMAL(20, 2) AS price,
           ((SELECT count(*) FROM raw_orders WHERE o_orderkey = l_orderkey)
               * (SELECT count(*) FROM (${suppliers_with_regions}) WHERE supplier_key = l_suppkey))::INTEGER AS m
    FROM raw_lineitem
),
gold AS (
    SELECT date_trunc('month', ship_date)::DATE AS gold_month, sum(total_line_items) AS n, sum(gross_revenue) AS gross
    FROM (${gold_supplier_rollup})
    GROUP BY ALL
)
SELECT ship_month, count(*) AS source_lines, count(*) FILTER (m = 0) AS dropped_lines,
       sum(greatest(m - 1, 0))::BIGINT AS extra_lines, coalesce(max(n), 0)::BIGINT AS gold_lines,
       sum(price) AS source_gross, sum(if(m = 0, price, 0)) AS dropped_gross,
       sum(price * greatest(m - 1, 0)) AS extra_gross, coalesce(max(gross), 0) AS gold_gross
FROM lines LEFT JOIN gold ON gold_month IS NOT DISTINCT FROM ship_month
GROUP BY ship_month
