SELECT po_id,
       order_date + promised_lead_days AS promised_date,
       coalesce(actual_date <= promised_date, false)::INT AS on_time,
       if(actual_date <= DATE '2025-04-30', 'Closed', 'Open') AS status
FROM raw_orders
