WITH to_date AS (
    SELECT DISTINCT vendor_id, strftime(order_date, '%Y-%m') AS month,
           count(*) OVER so_far AS total_pos, sum(on_time) OVER so_far AS punctual
    FROM {build_purchase_orders}
    WHERE order_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY vendor_id ORDER BY strftime(order_date, '%Y-%m'))
), scored AS (
    SELECT vendor_id, month, total_pos,
           printf('%.3f', punctual / total_pos)::DOUBLE AS on_time_rate,
           printf('%.1f', on_time_rate * 10)::DOUBLE AS delivery,
           printf('%.2f', price_score * 0.30 + delivery * 0.25 + quality_score * 0.20
                          + responsiveness * 0.10 + delivery * 0.10
                          + if(certified = 1, 10, 5)::DOUBLE * 0.05)::DOUBLE AS composite_score,
           CASE WHEN composite_score >= 8 THEN 'Preferred'
                WHEN composite_score >= 6.5 THEN 'Approved'
                ELSE 'Under Review' END AS status
    FROM to_date JOIN vendor_master USING (vendor_id) LEFT JOIN vendor_ratings USING (vendor_id)
)
SELECT * EXCLUDE (delivery),
       lag(status) OVER (PARTITION BY vendor_id ORDER BY month) AS previous_status,
       coalesce(status != previous_status, false) AS tier_changed
FROM scored
