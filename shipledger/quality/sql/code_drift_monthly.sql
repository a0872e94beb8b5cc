-- Each share counts for its own month, and negated for the month after it.
WITH counts AS (
    SELECT column_name, date_trunc('month', l_shipdate)::DATE AS ship_month, value, count(*) AS n
    FROM raw_lineitem UNPIVOT INCLUDE NULLS (value FOR column_name IN (l_shipmode, l_shipinstruct, l_returnflag))
    WHERE l_shipdate IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY column_name, ship_month) AS share,
           ship_month = min(ship_month) OVER (PARTITION BY column_name, value) AS is_new
    FROM counts
),
shifts AS (
    SELECT column_name, ship_month, value, max(n) AS n, bool_or(is_new) AS is_new,
           abs(sum(share)) AS shift, min(share) < 0 AS seen_last_month
    FROM (
        FROM shares
        UNION ALL BY NAME
        SELECT column_name, (ship_month + INTERVAL 1 MONTH)::DATE AS ship_month, value, -share AS share FROM shares
    )
    GROUP BY ALL
)
SELECT column_name, ship_month, sum(n)::BIGINT AS line_count, count(n) AS value_count,
       count(*) FILTER (is_new) AS new_values, if(bool_or(seen_last_month), sum(shift) / 2, NULL) AS drift
FROM shifts
GROUP BY column_name, ship_month
HAVING line_count > 0
