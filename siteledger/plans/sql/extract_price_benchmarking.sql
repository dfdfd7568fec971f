WITH shown AS (
    SELECT q.*, c.name AS material_category, unit, v.name AS vendor_name, city AS vendor_city,
           (quoted_price_inr::DECIMAL(28, 2) * 100)::HUGEINT AS paise
    FROM {build_vendor_quotations} q
    JOIN material_categories c USING (cat_id) JOIN vendor_master v USING (vendor_id)
), markets AS (
    SELECT cat_id, sum(paise) AS total, count(paise) AS n,
           max(quoted_price_inr) AS max_price_for_category,
           min(quoted_price_inr) AS min_price_for_category
    FROM shown
    GROUP BY cat_id
)
SELECT quote_id, material_category, unit, vendor_name, vendor_city, quoted_price_inr, delivery_days,
       payment_terms, quality_score, gst_compliant, saving_vs_avg_pct, selected,
       if(selected = 1, 'Selected', 'Not Selected') AS selection_status,
       total / (100 * n) AS avg_price_for_category, max_price_for_category, min_price_for_category,
       (2000 * (total - n * paise) + sign(total - n * paise) * abs(total))
           // nullif(2 * total, 0) / 10 AS vs_avg_pct
FROM shown JOIN markets USING (cat_id)
ORDER BY material_category NULLS FIRST, quoted_price_inr DESC NULLS LAST, quote_id
