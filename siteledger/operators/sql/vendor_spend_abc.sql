WITH ranked AS (
    SELECT vendor_id, sum(total_value_inr) AS spend_inr,
           row_number() OVER by_spend AS spend_rank,
           sum(spend_inr) OVER by_spend AS so_far, sum(spend_inr) OVER () AS total
    FROM {build_purchase_orders} SEMI JOIN vendor_master USING (vendor_id)
    GROUP BY vendor_id
    HAVING spend_inr > 0
    WINDOW by_spend AS (ORDER BY spend_inr DESC, vendor_id)
)
SELECT vendor_id, spend_inr, spend_rank, 100 * so_far::DOUBLE / total AS cumulative_pct,
       CASE WHEN 100 * (so_far - spend_inr) < 80 * total THEN 'A'
            WHEN 100 * (so_far - spend_inr) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
