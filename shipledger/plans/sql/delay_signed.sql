SELECT order_key, supplier_key, ship_date, receipt_date, commit_date, signed_delay AS ship_delay_days
FROM (${line_measures})
