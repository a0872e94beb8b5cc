SELECT order_key, supplier_key, ship_date, receipt_date, commit_date, ship_delay_days FROM (${line_measures})
