SELECT vendor_id, vendor_name, category, composite_score, delivery_score, price_score,
       quality_score, status, total_pos
FROM {vendor_scorecard}
ORDER BY composite_score DESC NULLS LAST, vendor_id
