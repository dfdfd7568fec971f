SELECT po_id, project_name AS project, vendor_name AS vendor, material_category AS category,
       quantity, unit, unit_price_inr, total_value_inr, on_time, three_way_match, status
FROM {extract_procurement_status}
ORDER BY total_value_inr DESC NULLS LAST, po_id
LIMIT 10
