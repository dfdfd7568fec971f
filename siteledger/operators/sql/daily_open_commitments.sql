WITH calendar AS (
    SELECT cat_id,
           unnest(generate_series((SELECT min(order_date) FROM raw_orders), DATE '2025-04-30',
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM material_categories
), open_days AS (
    SELECT po_id, cat_id, promised_date, total_value_inr,
           unnest(generate_series(order_date, least(actual_date - 1, DATE '2025-04-30'),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM {build_purchase_orders}
)
SELECT cat_id, calendar_date, count(po_id) AS open_pos,
       coalesce(sum(total_value_inr), 0) AS open_value_inr,
       count(*) FILTER (promised_date < calendar_date) AS overdue_pos
FROM calendar LEFT JOIN open_days USING (cat_id, calendar_date)
GROUP BY cat_id, calendar_date
