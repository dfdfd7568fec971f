WITH bills AS (
    SELECT DISTINCT *, coalesce(billed_qty * billed_price_inr::DECIMAL(28, 2), 0) AS amount,
           if(paid_date < invoice_date, invoice_date, paid_date) AS settled
    FROM vendor_invoices SEMI JOIN vendor_master USING (vendor_id)
    WHERE invoice_date <= DATE '2025-04-30'
), months AS (
    SELECT vendor_id,
           last_day(unnest(generate_series(date_trunc('month', min(invoice_date)),
                                           DATE '2025-04-01', INTERVAL 1 MONTH))) AS month_end
    FROM bills
    GROUP BY vendor_id
)
SELECT vendor_id, strftime(month_end, '%Y-%m') AS month,
       sum(if(last_day(invoice_date) = month_end, amount, 0)) AS billed_inr,
       sum(if(last_day(settled) = month_end, amount, 0)) AS paid_inr,
       sum(if(settled <= month_end, 0, amount)) AS owed_inr,
       sum(if(settled <= month_end, 0, if(due_date < month_end, amount, 0))) AS overdue_inr,
       count(*) FILTER (last_day(settled) = month_end) AS settled_invoices,
       count(*) FILTER (last_day(settled) = month_end AND paid_date > due_date) AS paid_late,
       avg(paid_date - due_date) FILTER (last_day(settled) = month_end AND paid_date > due_date)
           AS avg_days_late
FROM months JOIN bills USING (vendor_id)
WHERE invoice_date <= month_end
GROUP BY vendor_id, month_end
