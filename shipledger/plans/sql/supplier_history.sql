-- Every change ends the versions before it. The snapshot's rows are the first versions.
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT DISTINCT snapshot.*, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS valid_from,
           (SELECT min(changed_at) FROM supplier_changes WHERE s_suppkey = snapshot.s_suppkey) AS valid_to
    FROM raw_supplier AS snapshot
    WHERE s_suppkey IS NOT NULL
    UNION ALL
    SELECT COLUMNS('^s_'), change_id, changed_at,
           lead(changed_at) OVER (PARTITION BY s_suppkey ORDER BY changed_at, change_id)
    FROM (SELECT DISTINCT * FROM supplier_changes)
    QUALIFY op <> 'D'
)
