WITH candidates AS (
    SELECT quote_id, cat_id, vendor_id, quoted_price_inr, delivery_days, quality_score
    FROM {build_vendor_quotations} SEMI JOIN material_categories USING (cat_id)
    WHERE gst_compliant = 1 AND quoted_price_inr > 0
      AND delivery_days IS NOT NULL AND quality_score IS NOT NULL
)
SELECT *
FROM candidates q
WHERE NOT EXISTS (
    FROM candidates r
    WHERE r.cat_id = q.cat_id AND r.quoted_price_inr <= q.quoted_price_inr
      AND r.delivery_days <= q.delivery_days AND r.quality_score >= q.quality_score
      AND (r.quoted_price_inr < q.quoted_price_inr OR r.delivery_days < q.delivery_days
           OR r.quality_score > q.quality_score)
)
