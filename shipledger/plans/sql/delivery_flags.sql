SELECT order_key, supplier_key, ship_date, receipt_date, commit_date, on_time_flag, late_flag FROM (${line_measures})
