-- Every supplier against every other that sells one of its products.
WITH sales AS (
    SELECT l_suppkey AS supplier_key, l_partkey, sum(l_extendedprice) AS revenue
    FROM raw_lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_extendedprice > 0
    GROUP BY ALL
),
best AS (
    SELECT own.supplier_key, other.supplier_key AS substitute_key, count(*) AS products, sum(own.revenue) AS covered,
           row_number() OVER (PARTITION BY own.supplier_key ORDER BY sum(own.revenue) DESC, other.supplier_key) AS place
    FROM sales AS own JOIN sales AS other ON own.l_partkey = other.l_partkey AND own.supplier_key <> other.supplier_key
    GROUP BY own.supplier_key, other.supplier_key
    QUALIFY place <= 3
)
SELECT supplier_key, substitute_key, place::INTEGER AS substitute_rank,
       coalesce(products, 0) AS shared_products,
       coalesce(covered, 0) AS covered_revenue,
       coalesce(covered, 0)::DOUBLE / total::DOUBLE AS covered_share
FROM (SELECT supplier_key, sum(revenue) AS total FROM sales GROUP BY ALL) LEFT JOIN best USING (supplier_key)
