SELECT order_date, delivery_status, count(*) AS po_count,
       sum(delay_days)::BIGINT AS total_delay_days, avg(delay_days) AS avg_delay_days
FROM {extract_procurement_status}
GROUP BY ALL
