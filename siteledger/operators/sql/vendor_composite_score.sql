SELECT vendor_id, price_score, delivery_score, quality_score, responsiveness, gstin_verified,
       composite_score
FROM {build_vendor_scorecards}
