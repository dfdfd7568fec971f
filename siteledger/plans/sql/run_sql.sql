SELECT state, tiers.status AS vendor_status, count(*) AS po_count,
       count(DISTINCT vendor_id) AS vendor_count, sum(total_value_inr) AS value_inr
FROM {build_purchase_orders} JOIN projects USING (project_id) JOIN {vendor_tier} tiers USING (vendor_id)
WHERE three_way_match = 'Fail' AND order_date BETWEEN DATE '2024-10-01' AND DATE '2025-04-30'
GROUP BY ALL
