SELECT file_name, outcome, count(*) AS line_count, min(record_id) AS first_record_id,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share
FROM (${file_fields})
GROUP BY file_name, outcome
