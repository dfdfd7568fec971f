WITH versions AS (
    FROM raw_orders UNION ALL BY NAME FROM order_changes
)
SELECT po_id, project_id, vendor_id, cat_id, order_date, promised_lead_days, actual_date, quantity,
       unit_price_inr, three_way_match, amended, change_id AS last_change_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
