SELECT vendor_id, unnest(['delivery', 'quality', 'price']) AS criterion, vendor_name,
       unnest([delivery_score, quality_score, price_score]) AS score
FROM {vendor_scorecard}
