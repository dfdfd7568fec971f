SELECT po_id, p.name AS project, c.name AS material_category, balance_qty, unit, days_of_cover,
       grn_date AS last_receipt_date
FROM {days_of_cover} JOIN projects p USING (project_id) JOIN material_categories c USING (cat_id)
WHERE days_of_cover < 7
ORDER BY days_of_cover, po_id
