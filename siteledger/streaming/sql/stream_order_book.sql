SELECT vendor_id, count(*) AS total_pos, count(*) - count(actual_date) AS undelivered_pos,
       count(*) FILTER (actual_date <= order_date + promised_lead_days) AS on_time_pos,
       count(*) FILTER (amended = 1) AS amended_pos,
       coalesce(sum(quantity * unit_price_inr::DECIMAL(28, 2)), 0) AS spend_inr
FROM {merge_order_changes}
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
