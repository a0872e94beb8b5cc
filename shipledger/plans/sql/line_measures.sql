-- Conformed order lines with every measure that follows from the line alone.
SELECT *,
       extended_price AS gross_revenue,
       (extended_price::DECIMAL(20, 2) * (1 - discount_rate))::DECIMAL(30, 8) AS net_revenue,
       (receipt_date - commit_date)::INTEGER AS signed_delay,
       (signed_delay <= 0 IS TRUE)::INTEGER AS on_time_flag,
       (signed_delay > 0 IS TRUE)::INTEGER AS late_flag,
       if(signed_delay > 0, signed_delay, 0) AS ship_delay_days
FROM (${conform_lineitem})
