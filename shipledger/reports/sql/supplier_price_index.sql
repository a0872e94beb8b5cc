-- The frame holds the market's lines without those of the line's own supplier.
WITH compared AS (
    SELECT *, sum(l_extendedprice) OVER rivals / sum(l_quantity) OVER rivals AS rival_price
    FROM raw_lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
      AND l_quantity > 0 AND l_extendedprice > 0
    WINDOW rivals AS (
        PARTITION BY l_partkey, year(l_shipdate) ORDER BY l_suppkey
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT l_suppkey AS supplier_key, count(*) AS compared_lines, sum(l_extendedprice)::DECIMAL(28, 2) AS gross_revenue,
       sum(l_quantity * rival_price) AS benchmark_revenue, gross_revenue / benchmark_revenue AS price_index
FROM compared
WHERE rival_price IS NOT NULL
GROUP BY l_suppkey
