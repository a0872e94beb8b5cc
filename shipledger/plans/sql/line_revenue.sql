SELECT order_key, supplier_key, ship_date, gross_revenue, net_revenue FROM (${line_measures})
