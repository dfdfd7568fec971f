WITH totals AS (
    SELECT cat_id, count(*) AS amended_count,
           (sum(total_value_inr) * 100)::HUGEINT AS paise, count(total_value_inr) AS n
    FROM {build_purchase_orders}
    WHERE amended = 1
    GROUP BY cat_id
)
SELECT cat_id, name AS category, amended_count,
       (((2 * paise + sign(paise) * n) // (2 * n)) * 0.01)::DECIMAL(28, 2) AS avg_value_inr
FROM totals JOIN material_categories USING (cat_id)
ORDER BY amended_count DESC, cat_id
