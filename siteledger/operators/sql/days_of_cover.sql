WITH used AS (
    SELECT *, if(issued_qty < 30, 1, round_even(issued_qty / 30, 0)) AS daily_usage
    FROM {stock_reconciliation}
)
SELECT * EXCLUDE (daily_usage),
       round_even(balance_qty / daily_usage, 0)::INT AS days_of_cover,
       (days_of_cover < 7)::INT AS replenish_alert
FROM used
