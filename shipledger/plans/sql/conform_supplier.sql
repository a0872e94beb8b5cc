-- Suppliers under their business names.
SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_nationkey AS nation_key,
       s_phone AS supplier_phone, s_acctbal AS supplier_account_balance
FROM raw_supplier
