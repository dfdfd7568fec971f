SELECT po_id, unit, (quantity * unit_price_inr::DECIMAL(28, 2))::DECIMAL(28, 2) AS total_value_inr
FROM raw_orders LEFT JOIN material_categories USING (cat_id)
