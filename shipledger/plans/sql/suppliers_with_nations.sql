SELECT suppliers.*, n_name AS nation_name, n_regionkey AS region_key
FROM (${conform_supplier}) AS suppliers
JOIN raw_nation ON n_nationkey = nation_key
