SELECT vendor_id, vendor_name, name AS category, composite_score, on_time_rate, quality_score, status
FROM {build_vendor_scorecards} JOIN material_categories USING (cat_id)
WHERE composite_score IS NULL OR composite_score < 6.5
ORDER BY composite_score NULLS FIRST, vendor_id
