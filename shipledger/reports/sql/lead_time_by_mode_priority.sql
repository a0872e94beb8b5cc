SELECT nullif(upper(trim(facts.ship_mode, ' ')), '') AS ship_mode,
       nullif(upper(trim(facts.order_priority, ' ')), '') AS order_priority,
       count(*) AS line_items,
       avg(ship_date - order_date) AS average_handling_days, avg(receipt_date - ship_date) AS average_transit_days,
       avg((receipt_date > commit_date)::INTEGER) AS late_rate
FROM (${silver_line_facts}) AS facts
WHERE order_date <= ship_date AND ship_date <= receipt_date
GROUP BY 1, 2
