WITH totals AS (
    SELECT vendor_id, count(*) AS quote_count,
           sum((saving_vs_avg_pct * 100)::HUGEINT) AS hundredths, count(saving_vs_avg_pct) AS n
    FROM {build_vendor_quotations} SEMI JOIN material_categories USING (cat_id)
    GROUP BY vendor_id
)
SELECT vendor_id, name AS vendor_name, quote_count,
       (2 * hundredths + sign(hundredths) * n) // (2 * n) / 100 AS avg_saving_pct
FROM totals JOIN vendor_master USING (vendor_id)
