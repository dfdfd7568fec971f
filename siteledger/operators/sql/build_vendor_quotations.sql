WITH quotes AS (
    SELECT DISTINCT q.*, selected_price,
           if(certified = 1, 1, gst_declared) AS gst_compliant,
           nullif((high::DOUBLE + low::DOUBLE) / 2, 0) AS mid
    FROM raw_quotes q
    LEFT JOIN vendor_master v ON v.vendor_id = q.vendor_id
    LEFT JOIN price_benchmarks b ON b.cat_id = q.cat_id
)
SELECT quote_id, cat_id, vendor_id, quoted_price_inr, delivery_days, payment_terms, quality_score,
       gst_compliant,
       printf('%.2f', (mid - quoted_price_inr::DOUBLE) / mid * 100)::DOUBLE + 0 AS saving_vs_avg_pct,
       coalesce(gst_compliant = 1
                AND quoted_price_inr <= selected_price::DECIMAL(28, 2) * 1.02, false)::INT AS selected
FROM quotes
