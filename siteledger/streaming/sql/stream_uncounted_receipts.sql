SELECT po_id, project_id, grn_date, grn_date + 7 AS due_date,
       min(counted_at) FILTER (counted_at::DATE > grn_date + 7) AS first_late_count_at
FROM {goods_receipts} LEFT JOIN stock_counts USING (po_id)
GROUP BY po_id, project_id, grn_date
HAVING count(*) FILTER (counted_at::DATE BETWEEN grn_date AND grn_date + 7) = 0
