-- Each fact once for every day on which it is overdue.
SELECT region_key, commit_date + days::INTEGER AS backlog_date, count(*) AS overdue_lines,
       coalesce(sum(net_revenue), 0) AS overdue_net_revenue, avg(days) AS average_days_overdue
FROM (
    SELECT region_key, commit_date, net_revenue,
           unnest(range(1, least(receipt_date, DATE '2025-01-01') - commit_date)) AS days
    FROM (${silver_line_facts})
)
GROUP BY ALL
