WITH business AS (
    SELECT vendor_id, count(*) AS pos, sum(total_value_inr) AS spend
    FROM {build_purchase_orders}
    GROUP BY vendor_id
), standing AS (
    SELECT vendor_id, if(certified = 1, 1, 0) AS gstin_verified FROM vendor_master
)
SELECT vendor_id, vendor_name, category, city, gstin_verified, total_pos, on_time_pct,
       delivery_score, price_score, quality_score, responsiveness, composite_score, status,
       round(coalesce(spend, 0) * 0.00001, 2)::DOUBLE AS total_spend_lakhs,
       coalesce(pos, 0) AS actual_po_count
FROM {vendor_scorecard} JOIN standing USING (vendor_id) LEFT JOIN business USING (vendor_id)
ORDER BY composite_score DESC NULLS LAST, vendor_id
