WITH shares AS (
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY customer_key) AS share
    FROM (SELECT customer_key, supplier_key, sum(net_revenue) AS revenue FROM (${silver_line_facts}) GROUP BY ALL)
    WHERE customer_key IS NOT NULL AND revenue > 0
)
SELECT customer_key, count(*) AS supplier_count, sum(revenue) AS net_revenue,
       first(supplier_key ORDER BY revenue DESC, supplier_key) AS top_supplier_key,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY customer_key
