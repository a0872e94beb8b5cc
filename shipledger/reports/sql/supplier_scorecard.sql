SELECT supplier_key, count(*) AS line_items,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_key) AS customer_count,
       sum(gross_revenue)::DECIMAL(28, 2) AS gross_revenue, sum(net_revenue) AS net_revenue,
       count(*) FILTER (receipt_date <= commit_date) AS on_time_shipments,
       count(*) FILTER (receipt_date > commit_date) AS late_shipments,
       avg((receipt_date <= commit_date)::INTEGER) AS on_time_rate,
       sum(ship_delay_days) / count(*) AS average_ship_delay_days, max(ship_delay_days) AS maximum_ship_delay_days,
       count(*) FILTER (return_flag = 'R') AS returned_lines
FROM (${silver_line_facts})
GROUP BY supplier_key
