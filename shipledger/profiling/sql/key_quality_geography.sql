SELECT *
FROM (
    SELECT count_if(n_nationkey IS NULL)::BIGINT AS null_n_nationkey,
           count_if(n_regionkey IS NULL)::BIGINT AS null_n_regionkey,
           count(DISTINCT n_nationkey) AS distinct_n_nationkey, count(*) AS nation_row_count
    FROM raw_nation
) POSITIONAL JOIN (
    SELECT count_if(r_regionkey IS NULL)::BIGINT AS null_r_regionkey,
           count(DISTINCT r_regionkey) AS distinct_r_regionkey, count(*) AS region_row_count
    FROM raw_region
)
