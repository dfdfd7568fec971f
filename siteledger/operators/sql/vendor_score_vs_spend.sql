WITH business AS (
    SELECT vendor_id, count(*) AS po_count, sum(total_value_inr) AS total_spend_inr,
           (2000 * sum(on_time) + po_count) // (2 * po_count) / 10 AS actual_on_time_pct
    FROM {build_purchase_orders}
    GROUP BY vendor_id
)
SELECT vendor_id, vendor_name AS vendor, category, composite_score, status, po_count,
       total_spend_inr, actual_on_time_pct
FROM {vendor_scorecard} JOIN business USING (vendor_id)
ORDER BY total_spend_inr DESC NULLS LAST, vendor_id
