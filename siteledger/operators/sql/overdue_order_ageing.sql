WITH waiting AS (
    SELECT vendor_id, total_value_inr, DATE '2025-04-30' - promised_date AS days
    FROM {build_purchase_orders} SEMI JOIN vendor_master USING (vendor_id)
    WHERE status = 'Open'
)
SELECT vendor_id,
       CASE WHEN days > 90 THEN 'over 90' WHEN days > 30 THEN '31-90' WHEN days > 0 THEN '1-30'
            WHEN days <= 0 THEN 'not due' ELSE 'undated' END AS age_band,
       count(*) AS open_pos,
       coalesce(sum(total_value_inr), 0) AS open_value_inr,
       max(days)::INT AS max_days_overdue
FROM waiting
GROUP BY ALL
