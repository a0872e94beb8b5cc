SELECT count(*) AS target_grain_row_count,
       count_if(line_items_in_grain > 1)::BIGINT AS grain_rows_with_multiple_lineitems,
       max(line_items_in_grain) AS max_line_items_per_grain
FROM (${grain_counts})
