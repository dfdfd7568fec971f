WITH shown AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month
    FROM {build_purchase_orders} JOIN projects USING (project_id)
    SEMI JOIN vendor_master USING (vendor_id) SEMI JOIN material_categories USING (cat_id)
)
SELECT if(grouping(month) = 0, 'M', '-') || if(grouping(state) = 0, 'S', '-')
           || if(grouping(cat_id) = 0, 'C', '-') AS grain,
       month, state, cat_id, count(*) AS po_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(total_value_inr), 0) AS spend_inr, sum(on_time)::BIGINT AS on_time_pos
FROM shown
GROUP BY CUBE (month, state, cat_id)
HAVING po_count > 0
