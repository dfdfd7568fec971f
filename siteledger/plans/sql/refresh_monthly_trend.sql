WITH merged AS {merge_order_changes},
touched AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), '') AS month
    FROM (FROM raw_orders UNION ALL BY NAME FROM merged) SEMI JOIN order_changes USING (po_id)
)
SELECT *, coalesce(year_month, '') IN (FROM touched) AS refreshed
FROM (WITH raw_orders AS (FROM merged) FROM {extract_monthly_trend})
