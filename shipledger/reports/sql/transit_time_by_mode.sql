-- The share still out after some days is the product, over the days until then, of the share that stayed out.
WITH histogram AS (
    SELECT nullif(upper(trim(l_shipmode, ' ')), '') AS ship_mode, date_trunc('month', l_shipdate)::DATE AS ship_month,
           (least(l_receiptdate, DATE '2024-12-31') - l_shipdate)::INTEGER AS transit,
           count(*) AS n, count(*) FILTER (l_receiptdate <= DATE '2024-12-31') AS arrived
    FROM raw_lineitem
    WHERE transit >= 0
    GROUP BY ALL
),
daily AS (
    SELECT *, 1 - arrived / sum(n) OVER (PARTITION BY ship_mode, ship_month ORDER BY transit DESC) AS stayed
    FROM histogram
),
curve AS (
    SELECT *, round(product(stayed) OVER (PARTITION BY ship_mode, ship_month ORDER BY transit), 9) AS still_out
    FROM daily
)
SELECT ship_mode, ship_month, sum(n)::BIGINT AS line_items, sum(n - arrived)::BIGINT AS under_way,
       min(transit) FILTER (still_out <= 0.5) AS transit_p50, min(transit) FILTER (still_out <= 0.1) AS transit_p90
FROM curve
GROUP BY ALL
