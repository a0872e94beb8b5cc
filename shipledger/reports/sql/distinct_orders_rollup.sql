-- The exact numbers that the order sketches estimate.
SELECT CASE grouping(region_key, ship_year, ship_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'total'
       END AS rollup_level,
       region_key, coalesce(ship_month, ship_year)::DATE AS period_start, count(*) AS line_items,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM (
    SELECT *, date_trunc('year', ship_date) AS ship_year, date_trunc('month', ship_date) AS ship_month
    FROM (${silver_line_facts})
)
WHERE ship_date IS NOT NULL
GROUP BY ROLLUP (region_key, ship_year, ship_month)
HAVING count(*) > 0
