-- Each product's year beside the year before. Repricing is done in whole cents.
WITH years AS (
    SELECT l_suppkey AS supplier_key, l_partkey, year(l_shipdate)::INTEGER AS ship_year,
           (100 * sum(l_quantity))::HUGEINT AS units, sum(l_extendedprice) AS gross,
           sum(l_extendedprice::DECIMAL(20,2) * l_discount) AS discount
    FROM raw_lineitem
    WHERE COLUMNS('l_(suppkey|partkey|shipdate|discount)') IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0
    GROUP BY ALL
),
products AS (
    SELECT supplier_key, ship_year, this.gross AS g1, last.gross AS g0,
           coalesce(this.discount, 0) AS d1, coalesce(last.discount, 0) AS d0,
           ((2 * this.units * (100 * last.gross)::HUGEINT + last.units) // (2 * last.units))::DECIMAL(35,0) * 0.01 AS b
    FROM years AS this
    FULL JOIN (SELECT * REPLACE (ship_year + 1 AS ship_year) FROM years) AS last
        USING (supplier_key, l_partkey, ship_year)
)
SELECT supplier_key, ship_year,
       coalesce(sum(g0 - d0), 0)::DECIMAL(38,4) AS previous_revenue,
       coalesce(sum(g1 - d1), 0)::DECIMAL(38,4) AS net_revenue,
       coalesce(sum(b - g0), 0)::DECIMAL(38,2) AS volume_effect,
       coalesce(sum(g1 - b), 0)::DECIMAL(38,2) AS price_effect,
       coalesce(sum(g1) FILTER (g0 IS NULL), 0)::DECIMAL(38,2) AS gained_effect,
       coalesce(sum(-g0) FILTER (g1 IS NULL), 0)::DECIMAL(38,2) AS lost_effect,
       sum(d0 - d1)::DECIMAL(38,4) AS discount_effect
FROM products
WHERE ship_year <= (SELECT max(ship_year) FROM years)
GROUP BY ALL
