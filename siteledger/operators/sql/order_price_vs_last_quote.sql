WITH daily AS (
    SELECT vendor_id, cat_id, quoted_at::DATE AS day, quote_id, quoted_price_inr
    FROM raw_quotes
    WHERE quoted_price_inr > 0
    QUALIFY row_number() OVER (PARTITION BY vendor_id, cat_id, day
                               ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT po_id, o.vendor_id, o.cat_id, unit_price_inr, quote_id, quoted_price_inr,
       (order_date - day)::INT AS quote_age_days,
       (quantity * (unit_price_inr::DECIMAL(27, 2) - quoted_price_inr))::DECIMAL(38, 2)
           AS overpaid_inr
FROM raw_orders o
ASOF LEFT JOIN daily q ON q.vendor_id = o.vendor_id AND q.cat_id = o.cat_id AND order_date >= day
