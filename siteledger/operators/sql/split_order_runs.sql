WITH small AS (
    SELECT *, order_date - lag(order_date) OVER route > 7 AS after_break
    FROM {build_purchase_orders}
    WHERE project_id IS NOT NULL AND vendor_id IS NOT NULL AND cat_id IS NOT NULL
      AND order_date IS NOT NULL AND total_value_inr > 0 AND total_value_inr < 500000
    WINDOW route AS (PARTITION BY project_id, vendor_id, cat_id ORDER BY order_date, po_id)
), runs AS (
    SELECT *, count(*) FILTER (after_break) OVER route AS run
    FROM small
    WINDOW route AS (PARTITION BY project_id, vendor_id, cat_id ORDER BY order_date, po_id)
)
SELECT project_id, vendor_id, cat_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS po_count, sum(total_value_inr) AS total_value_inr, min(po_id) AS first_po_id
FROM runs
GROUP BY project_id, vendor_id, cat_id, run
HAVING sum(runs.total_value_inr) >= 500000
