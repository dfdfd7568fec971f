WITH versions AS (
    SELECT DISTINCT *, coalesce(changed_at, entered_at) AS valid_from,
           change_type IS NOT DISTINCT FROM 'delete' AS deleted,
           if(deleted, 0, coalesce(quantity * unit_price_inr::DECIMAL(27, 2), 0)) AS worth
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_changes)
)
SELECT po_id, (row_number() OVER history)::INT AS version_no, change_id, valid_from,
       lead(valid_from) OVER history AS valid_to, deleted, quantity, unit_price_inr,
       promised_lead_days, actual_date,
       (worth - lag(worth, 1, 0) OVER history)::DECIMAL(38, 2) AS value_change_inr
FROM versions
WINDOW history AS (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, change_id)
