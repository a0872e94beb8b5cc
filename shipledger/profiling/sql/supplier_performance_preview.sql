-- The two decimal means are rounded half away from zero in integers, since DuckDB averages in doubles.
SELECT supplier_key, order_key, ship_date, nation_key, region_key,
       count(*) AS total_line_items,
       if(order_key IS NULL, 0, 1)::BIGINT AS total_orders,
       sum(line.quantity)::DECIMAL(28, 2) AS total_quantity,
       sum(line.gross_revenue)::DECIMAL(28, 2) AS gross_revenue,
       sum(line.net_revenue)::DECIMAL(38, 4) AS net_revenue,
       (((sum(discount_rate) * 2000000)::BIGINT // count(discount_rate) + sign(sum(discount_rate))) // 2
           * 0.000001)::DECIMAL(22, 6) AS average_discount,
       (((sum(tax_rate) * 2000000)::BIGINT // count(tax_rate) + sign(sum(tax_rate))) // 2
           * 0.000001)::DECIMAL(22, 6) AS average_tax,
       count(*) FILTER (signed_delay <= 0) AS on_time_shipments,
       count(*) FILTER (signed_delay > 0) AS late_shipments,
       avg(signed_delay) AS average_ship_delay_days,
       max(signed_delay) AS maximum_ship_delay_days
FROM (${line_measures}) AS line
JOIN (${suppliers_with_regions}) USING (supplier_key)
GROUP BY supplier_key, order_key, ship_date, nation_key, region_key
