WITH supplied AS (
    SELECT vendor_id, cat_id, list_sort(list((actual_date - order_date)::INT)) AS days,
           count(*) AS deliveries,
           sum((actual_date - order_date > lead_max)::INT)::BIGINT AS beyond_usual
    FROM raw_orders JOIN material_categories USING (cat_id) SEMI JOIN vendor_master USING (vendor_id)
    WHERE actual_date BETWEEN order_date AND DATE '2025-04-30'
    GROUP BY ALL
)
SELECT vendor_id, cat_id, deliveries,
       days[(deliveries + 1) // 2] AS p50_days, days[(9 * deliveries + 9) // 10] AS p90_days,
       days[deliveries] AS max_days, beyond_usual
FROM supplied
