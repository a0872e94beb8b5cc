-- A load that stopped in silver keeps its bronze, and the second run stores the rest.
SELECT dataset, layer = 'bronze' AS readable_after_stop, if(layer = 'bronze', 1, 2) AS completed_in_run, row_count
FROM (${medallion_end_to_end})
