WITH lead_times AS (
    SELECT cat_id,
           ceil(avg(actual_date - order_date)
                + 1.6448536269514715 * stddev_pop(actual_date - order_date))::BIGINT AS safe_lead_days
    FROM raw_orders
    WHERE actual_date BETWEEN order_date AND DATE '2025-04-30'
    GROUP BY cat_id
), positions AS (
    SELECT project_id, cat_id,
           sum(greatest(1, round_even(issued_qty / 30, 0)))::BIGINT AS daily_usage,
           sum(balance_qty)::BIGINT AS on_hand
    FROM {stock_reconciliation} SEMI JOIN projects USING (project_id)
    SEMI JOIN material_categories USING (cat_id)
    WHERE balance_qty IS NOT NULL
    GROUP BY ALL
)
SELECT project_id, cat_id, daily_usage, safe_lead_days,
       daily_usage * safe_lead_days AS reorder_point, on_hand AS balance_qty,
       on_hand <= reorder_point AS reorder_now
FROM positions LEFT JOIN lead_times USING (cat_id)
