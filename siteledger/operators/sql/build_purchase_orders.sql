SELECT po_id, project_id, vendor_id, cat_id, order_date,
       order_date + promised_lead_days AS promised_date,
       actual_date,
       coalesce(actual_date <= promised_date, false)::INT AS on_time,
       quantity, unit, unit_price_inr,
       (quantity * unit_price_inr::DECIMAL(28, 2))::DECIMAL(28, 2) AS total_value_inr,
       three_way_match, amended,
       if(actual_date <= DATE '2025-04-30', 'Closed', 'Open') AS status
FROM raw_orders LEFT JOIN material_categories USING (cat_id)
