-- Every supplier with all that it can reach through shared phones and addresses.
WITH RECURSIVE contacts AS (
    SELECT s_suppkey AS supplier_key,
           nullif(regexp_replace(s_phone, '[^0-9]', '', 'g'), '') AS phone,
           nullif(trim(regexp_replace(
               translate(s_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
           ), ' '), '') AS address
    FROM raw_supplier
    WHERE s_suppkey IS NOT NULL
),
links AS (
    SELECT a.supplier_key AS here, b.supplier_key AS there FROM contacts AS a JOIN contacts AS b USING (phone)
    UNION
    SELECT a.supplier_key, b.supplier_key FROM contacts AS a JOIN contacts AS b USING (address)
),
reached(supplier_key, other) AS (
    SELECT supplier_key, supplier_key FROM contacts
    UNION
    SELECT supplier_key, there FROM reached JOIN links ON here = other
)
SELECT supplier_key, min(other) AS group_key, count(DISTINCT other) AS group_size FROM reached GROUP BY supplier_key
