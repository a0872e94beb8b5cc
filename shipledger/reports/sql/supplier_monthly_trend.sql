WITH facts AS (
    SELECT *, date_trunc('month', ship_date)::DATE AS ship_month FROM (${silver_line_facts})
),
months AS (
    SELECT supplier_key, unnest(generate_series(min(ship_month), max(ship_month), INTERVAL 1 MONTH))::DATE AS ship_month
    FROM facts
    GROUP BY supplier_key
),
totals AS (
    SELECT supplier_key, ship_month, count(order_key) AS line_items, coalesce(sum(net_revenue), 0) AS net_revenue,
           count(*) FILTER (receipt_date > commit_date) AS late, count(receipt_date - commit_date) AS dated
    FROM months LEFT JOIN facts USING (supplier_key, ship_month)
    GROUP BY ALL
)
SELECT supplier_key, ship_month, line_items, net_revenue,
       net_revenue - lag(net_revenue) OVER recent AS revenue_change,
       sum(late) OVER recent / nullif(sum(dated) OVER recent, 0) AS late_rate_3m
FROM totals
WINDOW recent AS (PARTITION BY supplier_key ORDER BY ship_month ROWS 2 PRECEDING)
