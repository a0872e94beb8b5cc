SELECT * FROM (${conform_lineitem}) JOIN (${conform_orders}) USING (order_key)
