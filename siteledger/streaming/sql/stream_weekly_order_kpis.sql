SELECT date_trunc('week', order_date)::DATE AS week_start, cat_id, count(*) AS pos_raised,
       coalesce(sum(quantity * unit_price_inr::DECIMAL(28, 2)), 0) AS value_inr,
       count(*) FILTER (quantity * unit_price_inr::DECIMAL(28, 2) >= 500000) AS high_value_pos,
       count(*) FILTER (entered_at::DATE > order_date + 7) AS late_entries
FROM raw_orders SEMI JOIN material_categories USING (cat_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
