WITH tested AS (
    SELECT po_id,
           order_date IS NULL OR promised_lead_days IS NULL OR quantity IS NULL
               OR unit_price_inr IS NULL AS missing_value,
           least(quantity, unit_price_inr) <= 0 AS not_positive,
           actual_date < order_date AS delivered_before_order,
           promised_lead_days NOT BETWEEN lead_min AND lead_max AS lead_out_of_range,
           o.cat_id != v.cat_id AS outside_vendor_category,
           three_way_match NOT IN ('Pass', 'Fail') AS bad_match_label,
           row_number() OVER (
               PARTITION BY project_id, vendor_id, o.cat_id, order_date, promised_lead_days,
                            actual_date, quantity, unit_price_inr, three_way_match, amended
               ORDER BY po_id) > 1 AS double_entry
    FROM raw_orders o
    LEFT JOIN material_categories USING (cat_id) LEFT JOIN vendor_master v USING (vendor_id)
)
SELECT po_id, rule
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE po_id) INTO NAME rule VALUE broken)
WHERE broken
