SELECT CASE grouping(region_key, nation_key, ship_year)
           WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total'
       END AS rollup_level,
       region_key, nation_key, ship_year, count(*) AS line_items,
       count(DISTINCT supplier_key) AS supplier_count, count(DISTINCT order_key) AS order_count,
       sum(net_revenue) AS net_revenue, avg((receipt_date > commit_date)::INTEGER) AS late_rate
FROM (SELECT *, year(ship_date)::INTEGER AS ship_year FROM (${silver_line_facts}))
GROUP BY ROLLUP (region_key, nation_key, ship_year)
HAVING count(*) > 0
