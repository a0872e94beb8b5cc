SELECT supplier_key, net_revenue, row_number() OVER ranking AS revenue_rank,
       net_revenue / sum(net_revenue) OVER () AS revenue_share,
       sum(net_revenue) OVER ranking / sum(net_revenue) OVER () AS cumulative_share
FROM (SELECT supplier_key, sum(net_revenue) AS net_revenue FROM (${silver_line_facts}) GROUP BY ALL)
WHERE net_revenue > 0
WINDOW ranking AS (ORDER BY net_revenue DESC, supplier_key)
