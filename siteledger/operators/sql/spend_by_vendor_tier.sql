WITH per_vendor AS (
    SELECT cat_id, vendor_id, count(*) AS pos, coalesce(sum(total_value_inr), 0) AS spend
    FROM {build_purchase_orders} SEMI JOIN material_categories USING (cat_id)
    GROUP BY ALL
)
SELECT cat_id, status, count(*) AS vendor_count, sum(pos)::BIGINT AS po_count,
       sum(spend) AS spend_inr,
       100 * spend_inr::DOUBLE / nullif(sum(spend_inr) OVER (PARTITION BY cat_id), 0)
           AS spend_share_pct,
       first(vendor_id ORDER BY spend DESC, vendor_id) AS top_vendor_id
FROM per_vendor JOIN {vendor_tier} USING (vendor_id)
GROUP BY cat_id, status
