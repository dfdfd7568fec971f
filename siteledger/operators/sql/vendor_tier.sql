SELECT vendor_id, composite_score, status FROM {build_vendor_scorecards}
