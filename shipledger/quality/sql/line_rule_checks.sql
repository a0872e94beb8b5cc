WITH verdicts AS (
    SELECT l_quantity > 0 AS quantity_positive, l_extendedprice > 0 AS price_positive,
           l_discount BETWEEN 0 AND 1 AS discount_fraction, l_tax BETWEEN 0 AND 1 AS tax_fraction,
           l_receiptdate >= l_shipdate AS receipt_not_before_ship,
           l_shipdate >= (SELECT min(o_orderdate) FROM raw_orders WHERE o_orderkey = l_orderkey)
               AS ship_not_before_order
    FROM raw_lineitem
)
SELECT rule_name, count(*) FILTER (holds) AS passed_rows, count(*) FILTER (NOT holds) AS failed_rows,
       (SELECT count(*) FROM raw_lineitem) - count(holds) AS unknown_rows
-- The added row of nulls lists every rule even when there are no lines.
FROM (FROM verdicts UNION ALL BY NAME SELECT NULL AS quantity_positive)
UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (*))
GROUP BY rule_name
