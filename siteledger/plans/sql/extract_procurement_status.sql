WITH sites (project_id, project_name, project_state) AS (SELECT project_id, name, state FROM projects),
     firms (vendor_id, vendor_name, vendor_city) AS (SELECT vendor_id, name, city FROM vendor_master)
SELECT po_id, project_name, project_state, vendor_name, vendor_city, name AS material_category,
       order_date, promised_date, actual_date, on_time,
       (actual_date - promised_date)::DOUBLE AS delay_days,
       quantity, o.unit, unit_price_inr, total_value_inr,
       round(total_value_inr * 0.00001, 2)::DOUBLE AS total_value_lakhs,
       three_way_match, amended, status,
       if(delay_days <= 0, 'On Time', 'Delayed') AS delivery_status,
       if(total_value_inr >= 500000, 'High Value',
          if(total_value_inr >= 100000, 'Medium Value', 'Low Value')) AS value_band
FROM {build_purchase_orders} o
JOIN sites USING (project_id) JOIN firms USING (vendor_id) JOIN material_categories USING (cat_id)
ORDER BY order_date NULLS FIRST, po_id
