SELECT order_key, count(*) AS line_items, count(DISTINCT supplier_key) AS supplier_count,
       count(*) FILTER (receipt_date IS NULL) AS open_lines,
       count(*) FILTER (receipt_date > commit_date) AS late_lines,
       if(open_lines = 0, max(receipt_date), NULL) AS completed_on,
       bool_and(receipt_date <= commit_date IS TRUE) AS on_time_in_full,
       first(supplier_key ORDER BY ship_delay_days DESC, supplier_key) FILTER (receipt_date > commit_date)
           AS worst_supplier_key
FROM (${silver_line_facts})
GROUP BY order_key
