WITH short AS (
    SELECT project_id, cat_id, count(*) AS alerts,
           sum(14 * greatest(1, round_even(issued_qty / 30, 0)) - balance_qty)::BIGINT
               AS shortfall_qty
    FROM {days_of_cover}
    WHERE replenish_alert = 1
    GROUP BY ALL
), coming AS (
    SELECT project_id, cat_id, sum(quantity)::BIGINT AS units
    FROM {build_purchase_orders}
    WHERE status = 'Open' AND quantity > 0
    GROUP BY ALL
), best AS (
    SELECT cat_id, min(vendor_id) AS vendor_id FROM {best_vendor_per_category} GROUP BY cat_id
)
SELECT project_id, cat_id, alerts, shortfall_qty, coalesce(units, 0) AS on_order_qty,
       greatest(shortfall_qty - on_order_qty, 0) AS reorder_qty, vendor_id,
       (reorder_qty * selected_price::DECIMAL(19, 2))::DECIMAL(38, 2) AS estimated_cost_inr
FROM short
JOIN projects USING (project_id)
JOIN material_categories USING (cat_id)
LEFT JOIN coming USING (project_id, cat_id)
LEFT JOIN best USING (cat_id)
LEFT JOIN price_benchmarks USING (cat_id)
