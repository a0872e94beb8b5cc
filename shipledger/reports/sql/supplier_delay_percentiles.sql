SELECT supplier_key, len(delays) AS line_items,
       delays[(50 * line_items + 99) // 100] AS delay_p50,
       delays[(90 * line_items + 99) // 100] AS delay_p90,
       delays[(99 * line_items + 99) // 100] AS delay_p99
FROM (
    SELECT supplier_key, list(signed_delay ORDER BY signed_delay) AS delays
    FROM (${line_measures})
    WHERE supplier_key IS NOT NULL AND signed_delay IS NOT NULL
    GROUP BY supplier_key
)
