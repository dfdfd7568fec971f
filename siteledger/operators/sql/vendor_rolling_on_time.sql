WITH orders AS (
    FROM {build_purchase_orders} WHERE vendor_id IS NOT NULL AND order_date IS NOT NULL
), records AS (
    SELECT day.vendor_id, day.order_date, count(due.po_id) AS due_pos,
           count(*) FILTER (due.on_time = 1) AS on_time_pos
    FROM (SELECT DISTINCT vendor_id, order_date FROM orders) day
    LEFT JOIN orders due ON due.vendor_id = day.vendor_id
                        AND due.promised_date BETWEEN day.order_date - 90 AND day.order_date - 1
    GROUP BY ALL
)
SELECT po_id, vendor_id, order_date, due_pos, on_time_pos,
       100 * on_time_pos / nullif(due_pos, 0) AS on_time_pct
FROM orders JOIN records USING (vendor_id, order_date)
