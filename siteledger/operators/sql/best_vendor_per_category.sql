SELECT cat_id, vendor_id, name AS category, vendor_name, city, composite_score, status
FROM {build_vendor_scorecards} JOIN material_categories USING (cat_id)
QUALIFY composite_score = max(composite_score) OVER (PARTITION BY cat_id)
ORDER BY category NULLS FIRST, vendor_id
