SELECT vendor_id, vendor_name, name AS category, city, total_pos,
       round(on_time_rate::VARCHAR::DECIMAL(30, 18) * 100, 1)::DOUBLE AS on_time_pct,
       delivery_score, price_score, quality_score, responsiveness, composite_score, status
FROM {build_vendor_scorecards} JOIN material_categories USING (cat_id)
ORDER BY composite_score DESC NULLS LAST, vendor_id
