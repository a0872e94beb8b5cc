SELECT l_suppkey AS supplier_key, l_receiptdate - days_back::INTEGER AS window_start, count(*) AS receipts,
       count(*) FILTER (l_receiptdate > l_commitdate) AS late_receipts, late_receipts / receipts AS late_rate
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${stream_bronze_ingest}))
WHERE op <> 'D' AND l_suppkey IS NOT NULL AND l_commitdate IS NOT NULL
  AND l_receiptdate = make_timestamp(epoch_us(changed_at))::DATE
GROUP BY supplier_key, window_start
HAVING receipts >= 5 AND late_rate > 0.5
