-- Each line change with the last change of its supplier until then.
SELECT line.change_id, line.changed_at, l_suppkey,
       CASE WHEN moved.op = 'D' THEN 'deleted' WHEN moved.op IS NOT NULL THEN 'change'
            WHEN listed.s_suppkey IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS basis,
       moved.change_id AS supplier_change_id,
       CASE basis WHEN 'change' THEN moved.s_nationkey WHEN 'snapshot' THEN listed.nation END AS nation_key
FROM lineitem_changes AS line
LEFT JOIN supplier_changes AS moved ON moved.s_suppkey = l_suppkey AND moved.changed_at <= line.changed_at
LEFT JOIN (SELECT s_suppkey, min(s_nationkey) AS nation FROM raw_supplier GROUP BY ALL) AS listed
    ON listed.s_suppkey = l_suppkey
WHERE line.op <> 'D'
QUALIFY row_number() OVER (PARTITION BY line.change_id ORDER BY moved.changed_at DESC, moved.change_id DESC) = 1
