SELECT nation_key, ship_year,
       (row_number() OVER (market ORDER BY net_revenue DESC, supplier_key))::INTEGER AS revenue_rank,
       supplier_key, net_revenue, net_revenue / nullif(sum(net_revenue) OVER market, 0) AS revenue_share
FROM (
    SELECT nation_key, year(ship_date)::INTEGER AS ship_year, supplier_key, sum(net_revenue) AS net_revenue
    FROM (${silver_line_facts})
    GROUP BY ALL
)
WHERE ship_year IS NOT NULL AND net_revenue IS NOT NULL
WINDOW market AS (PARTITION BY nation_key, ship_year)
QUALIFY revenue_rank <= 5
