WITH bills AS (
    SELECT DISTINCT * FROM vendor_invoices
    WHERE invoice_date IS NULL OR invoice_date <= DATE '2025-04-30'
)
SELECT o.po_id,
       any_value(r.system_qty) AS booked_qty,
       count(b.invoice_id) AS invoice_count,
       coalesce(sum(b.billed_qty), 0)::BIGINT AS billed_qty,
       coalesce(sum(b.billed_qty * b.billed_price_inr::DECIMAL(28, 2)), 0) AS billed_inr,
       CASE WHEN count(r.po_id) = 0 THEN if(invoice_count = 0, 'open', 'not_received')
            WHEN invoice_count = 0 THEN 'not_invoiced'
            WHEN bool_or(r.system_qty IS NULL OR o.quantity IS NULL OR b.billed_qty IS NULL
                         OR o.vendor_id || b.vendor_id IS NULL
                         OR o.unit_price_inr - b.billed_price_inr IS NULL) THEN 'incomplete'
            WHEN bool_or(b.vendor_id != o.vendor_id) THEN 'wrong_vendor'
            WHEN any_value(o.quantity) != booked_qty OR sum(b.billed_qty) != booked_qty
                THEN 'quantity_mismatch'
            WHEN bool_or(50 * abs(b.billed_price_inr - o.unit_price_inr) > abs(o.unit_price_inr))
                THEN 'price_mismatch'
            ELSE 'matched' END AS outcome,
       any_value(o.three_way_match) AS recorded_label
FROM raw_orders o
LEFT JOIN {stock_reconciliation} r ON r.po_id = o.po_id
LEFT JOIN bills b ON b.po_id = o.po_id
GROUP BY o.po_id
