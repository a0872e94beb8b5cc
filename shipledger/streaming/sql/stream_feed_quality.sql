SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) AS deliveries,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (op = 'D') AS deletes,
       count(DISTINCT change_id) FILTER (op <> 'D' AND l_suppkey IS NULL) AS null_supplier_changes,
       count(DISTINCT change_id) FILTER (lag_seconds > 3600) AS late_changes,
       max(lag_seconds) AS max_lag_seconds
FROM (SELECT *, (epoch_us(published_at) - epoch_us(changed_at)) / 1e6 AS lag_seconds FROM lineitem_changes)
GROUP BY ALL
