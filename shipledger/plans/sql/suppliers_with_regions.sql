SELECT suppliers.*, r_name AS region_name
FROM (${suppliers_with_nations}) AS suppliers
JOIN raw_region ON r_regionkey = region_key
