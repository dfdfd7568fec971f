WITH trend AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, cat_id, project_id, count(*) AS po_count,
           sum(quantity)::BIGINT AS total_qty, sum(total_value_inr) AS spend,
           count(*) FILTER (on_time = 1) AS on_time_count, count(*) FILTER (amended = 1) AS amendments
    FROM {build_purchase_orders}
    GROUP BY ALL
)
SELECT year_month, cat_id, project_id, c.name AS material_category, p.name AS project_name,
       po_count, total_qty, spend AS total_value_inr,
       round(spend * 0.00001, 2)::DOUBLE AS total_value_lakhs, on_time_count,
       (2000 * on_time_count + po_count) // (2 * po_count) / 10 AS on_time_pct, amendments
FROM trend JOIN material_categories c USING (cat_id) JOIN projects p USING (project_id)
ORDER BY year_month NULLS FIRST, material_category NULLS FIRST, cat_id, project_id
