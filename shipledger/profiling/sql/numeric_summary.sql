WITH amounts AS (SELECT l_quantity, l_extendedprice, l_discount, l_tax FROM raw_lineitem)
SELECT 'count' AS summary, count(COLUMNS(*))::DOUBLE FROM amounts
UNION ALL SELECT 'min', min(COLUMNS(*)) FROM amounts
UNION ALL SELECT 'max', max(COLUMNS(*)) FROM amounts
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM amounts
UNION ALL SELECT 'stddev', stddev_samp(COLUMNS(*)) FROM amounts
