WITH deciding AS (
    SELECT po_id, system_qty, issued_qty
    FROM stock_counts
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT *,
       if(system_qty < issued_qty, 0, system_qty - issued_qty) AS balance_qty,
       (received_qty = system_qty)::INT AS accuracy_flag
FROM {goods_receipts} LEFT JOIN deciding USING (po_id)
