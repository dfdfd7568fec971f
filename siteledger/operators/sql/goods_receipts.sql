SELECT po_id, cat_id, project_id, actual_date AS grn_date, quantity AS received_qty
FROM raw_orders
WHERE actual_date <= DATE '2025-04-30'
