-- For layers stored from the snapshot. A month is stale if any whole row occurs more often on one side.
WITH sides AS (
    SELECT 'silver_line_facts' AS dataset, true AS is_stored, ship_date, fact::VARCHAR AS whole_row
    FROM (${silver_line_facts}) AS fact
    UNION ALL SELECT 'silver_line_facts', false, ship_date, fact::VARCHAR FROM (${changed_line_facts}) AS fact
    UNION ALL SELECT 'gold_supplier_rollup', true, ship_date, gold::VARCHAR FROM (${gold_supplier_rollup}) AS gold
    UNION ALL SELECT 'gold_supplier_rollup', false, ship_date, gold::VARCHAR FROM (${changed_supplier_rollup}) AS gold
),
counted AS (
    SELECT dataset, ship_date, whole_row, count(*) FILTER (is_stored) AS kept, count(*) FILTER (NOT is_stored) AS fresh
    FROM sides
    GROUP BY ALL
)
SELECT dataset, date_trunc('month', ship_date)::DATE AS ship_month,
       sum(kept)::BIGINT AS stored_rows, sum(fresh)::BIGINT AS fresh_rows, bool_or(kept <> fresh) AS is_stale
FROM counted
GROUP BY ALL
