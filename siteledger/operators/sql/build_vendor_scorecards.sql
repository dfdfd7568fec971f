SELECT vendor_id, name AS vendor_name, cat_id, city,
       if(certified = 1, 1, 0) AS gstin_verified,
       total_pos, on_time_rate, delivery_score, price_score, quality_score, responsiveness,
       printf('%.2f', price_score * 0.30 + delivery_score * 0.25 + quality_score * 0.20
                      + responsiveness * 0.10 + delivery_score * 0.10
                      + if(certified = 1, 10, 5)::DOUBLE * 0.05)::DOUBLE AS composite_score,
       CASE WHEN composite_score >= 8 THEN 'Preferred'
            WHEN composite_score >= 6.5 THEN 'Approved'
            ELSE 'Under Review' END AS status
FROM vendor_master
JOIN {vendor_delivery_stats} USING (vendor_id)
LEFT JOIN vendor_ratings USING (vendor_id)
