WITH spans AS (
    SELECT cat_id,
           promised_date - order_date AS p,
           actual_date - order_date AS a,
           actual_date - promised_date AS d
    FROM {build_purchase_orders}
)
SELECT cat_id, name AS material_category,
       (20 * sum(p) + sign(sum(p)) * count(p)) // (2 * count(p)) / 10 AS avg_promised_lead_days,
       (20 * sum(a) + sign(sum(a)) * count(a)) // (2 * count(a)) / 10 AS avg_actual_lead_days,
       (20 * sum(d) + sign(sum(d)) * count(d)) // (2 * count(d)) / 10 AS avg_delay_days
FROM spans JOIN material_categories USING (cat_id)
GROUP BY ALL
ORDER BY avg_delay_days DESC NULLS LAST, cat_id
