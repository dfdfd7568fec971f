WITH totals AS (
    SELECT vendor_id, cat_id, count(*) AS total_quotes, sum(selected)::BIGINT AS times_selected,
           (sum(quoted_price_inr) * 100)::HUGEINT AS paise, count(quoted_price_inr) AS n,
           sum((quality_score::VARCHAR::DECIMAL(30, 9) * 1000000000)::HUGEINT) AS marks,
           count(quality_score)::HUGEINT * 1000000000 AS marked
    FROM {build_vendor_quotations}
    GROUP BY ALL
)
SELECT vendor_id, t.cat_id, v.name AS vendor_name, c.name AS category, total_quotes, times_selected,
       (((2 * paise + sign(paise) * n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_quoted_price,
       (20 * marks + sign(marks) * marked) // (2 * marked) / 10 AS avg_quality_score
FROM totals t JOIN material_categories c USING (cat_id) JOIN vendor_master v USING (vendor_id)
ORDER BY times_selected DESC, avg_quoted_price NULLS FIRST, vendor_id, t.cat_id
