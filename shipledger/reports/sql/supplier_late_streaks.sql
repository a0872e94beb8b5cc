-- Within a run, a day's position among all days and among the days of its kind differ by a constant.
WITH days AS (
    SELECT supplier_key, receipt_date, sum(late_flag) AS late, avg(late_flag) > 0.5 AS is_bad
    FROM (${line_measures})
    WHERE supplier_key IS NOT NULL AND signed_delay IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_key ORDER BY receipt_date)
              - row_number() OVER (PARTITION BY supplier_key, is_bad ORDER BY receipt_date) AS run
    FROM days
)
SELECT supplier_key, min(receipt_date) AS streak_start, max(receipt_date) AS streak_end,
       count(*) AS delivery_days, sum(late)::BIGINT AS late_lines
FROM runs
WHERE is_bad
GROUP BY supplier_key, run
HAVING count(*) >= 3
