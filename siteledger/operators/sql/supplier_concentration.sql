WITH shares AS (
    SELECT cat_id, vendor_id, sum(total_value_inr) AS spend,
           100 * spend::DOUBLE / sum(spend) OVER (PARTITION BY cat_id) AS share
    FROM {build_purchase_orders}
    SEMI JOIN material_categories USING (cat_id) SEMI JOIN vendor_master USING (vendor_id)
    WHERE quantity > 0 AND unit_price_inr > 0
    GROUP BY cat_id, vendor_id
)
SELECT cat_id, count(*) AS vendor_count, sum(spend) AS spend_inr,
       first(vendor_id ORDER BY spend DESC, vendor_id) AS top_vendor_id,
       max(share) AS top_vendor_share_pct, sum(share * share) AS hhi,
       10000 / hhi AS effective_vendors
FROM shares
GROUP BY cat_id
ORDER BY cat_id
