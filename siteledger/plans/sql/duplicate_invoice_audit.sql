WITH bills AS (
    SELECT DISTINCT invoice_id, vendor_id, invoice_date, paid_date,
           nullif(upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')), '') AS number,
           billed_qty * billed_price_inr::DECIMAL(38, 2) AS amount_inr
    FROM vendor_invoices
), matches AS (
    SELECT later, earlier, 'same_number' AS reason
    FROM bills later JOIN bills earlier USING (vendor_id, number)
    UNION ALL
    SELECT later, earlier, 'near_number'
    FROM bills later JOIN bills earlier USING (vendor_id, amount_inr)
    WHERE amount_inr > 0 AND levenshtein(later.number, earlier.number) = 1
      AND abs(later.invoice_date - earlier.invoice_date) <= 45
)
SELECT later.invoice_id AS invoice_id, later.vendor_id AS vendor_id,
       earlier.invoice_id AS original_invoice_id, reason, later.amount_inr AS amount_inr,
       later.paid_date IS NOT NULL AND earlier.paid_date IS NOT NULL AS paid_twice
FROM matches
WHERE earlier.invoice_id < later.invoice_id
QUALIFY row_number() OVER (PARTITION BY later.invoice_id ORDER BY earlier.invoice_id) = 1
