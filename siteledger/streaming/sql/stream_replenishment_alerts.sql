SELECT po_id, project_id, cat_id, count_id, counted_at, balance_qty, days_of_cover
FROM {days_of_cover} JOIN stock_counts USING (po_id)
WHERE replenish_alert = 1
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY counted_at DESC, count_id DESC) = 1
