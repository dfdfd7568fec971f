WITH watched AS (
    SELECT cat_id, status = 'Closed' AS delivered,
           (if(delivered, actual_date, DATE '2025-04-30') - order_date)::INT AS days
    FROM {build_purchase_orders} SEMI JOIN material_categories USING (cat_id)
    WHERE days >= 0
), steps AS (
    SELECT cat_id, days,
           (SELECT count(*) FROM watched w WHERE w.cat_id = d.cat_id AND w.days >= d.days)
               AS waiting_pos,
           count(*) AS delivered_pos
    FROM watched d
    WHERE delivered
    GROUP BY cat_id, days
)
SELECT *,
       (1 - product(1 - delivered_pos / waiting_pos) OVER (PARTITION BY cat_id ORDER BY days)) * 100
           AS delivered_pct
FROM steps
