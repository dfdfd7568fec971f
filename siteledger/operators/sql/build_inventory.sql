SELECT printf('INV%04d', row_number() OVER (ORDER BY po_id)) AS inv_id,
       po_id, cat_id, project_id, grn_date, received_qty, system_qty, issued_qty, balance_qty, unit,
       days_of_cover, accuracy_flag, replenish_alert
FROM {days_of_cover} LEFT JOIN material_categories USING (cat_id)
