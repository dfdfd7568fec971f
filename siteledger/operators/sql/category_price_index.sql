WITH purchases AS (
    SELECT *,
           abs(ln(unit_price_inr)
               - median(floor(ln(unit_price_inr) * 10)) OVER (PARTITION BY cat_id) / 10) <= ln(5)
               AS plausible
    FROM {build_purchase_orders} SEMI JOIN material_categories USING (cat_id)
    WHERE quantity > 0 AND unit_price_inr > 0 AND vendor_id IS NOT NULL AND order_date IS NOT NULL
), bought AS (
    SELECT cat_id, vendor_id, date_trunc('month', order_date) AS first_day,
           sum(quantity) FILTER (plausible) AS q,
           (sum(total_value_inr) FILTER (plausible))::DOUBLE / q AS p,
           count(*) FILTER (NOT plausible) AS implausible
    FROM purchases
    GROUP BY cat_id, vendor_id, first_day
), pairs AS (
    SELECT now.*, was.p AS was_p, was.q AS was_q, now.p / was.p BETWEEN 0.5 AND 2 AS steady
    FROM bought now
    LEFT JOIN bought was ON was.cat_id = now.cat_id AND was.vendor_id = now.vendor_id
                        AND was.first_day + INTERVAL 1 MONTH = now.first_day
), links AS (
    SELECT cat_id, strftime(first_day, '%Y-%m') AS month,
           count(*) FILTER (steady) AS matched_vendors,
           count(*) FILTER (NOT steady) AS screened_vendors,
           sum(implausible)::BIGINT AS screened_orders,
           sqrt(sum(p * was_q) FILTER (steady) / sum(was_p * was_q) FILTER (steady)
                * sum(p * q) FILTER (steady) / sum(was_p * q) FILTER (steady)) AS price_ratio
    FROM pairs
    GROUP BY ALL
)
SELECT *,
       100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY cat_id ORDER BY month)
           AS price_index
FROM links
ORDER BY cat_id, month
