SELECT * FROM (${conform_lineitem}) JOIN (${conform_supplier}) USING (supplier_key)
