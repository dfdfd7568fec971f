WITH bought AS (
    SELECT cat_id, sum(quantity) AS units, (sum(total_value_inr) * 100)::HUGEINT AS spent
    FROM {build_purchase_orders}
    GROUP BY cat_id
), quoted AS (
    SELECT cat_id, (sum(quoted_price_inr) * 100)::HUGEINT AS paise, count(quoted_price_inr) AS n
    FROM (SELECT DISTINCT * FROM raw_quotes)
    GROUP BY cat_id
), compared AS (
    SELECT *, units * paise AS market, market - spent * n AS gap,
           (2 * market + sign(market) * n) // (2 * n) AS would
    FROM bought JOIN quoted USING (cat_id) JOIN material_categories USING (cat_id)
), overall AS (
    SELECT *, sum(would - spent) OVER () AS all_saved,
           sum(would) FILTER (spent IS NOT NULL) OVER () AS all_would
    FROM compared
)
SELECT cat_id, name AS material_category,
       (((2 * paise + sign(paise) * n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_market_price,
       (spent * 0.01)::DECIMAL(38, 2) AS actual_spend_inr,
       (would * 0.01)::DECIMAL(38, 2) AS would_have_spent_inr,
       (2000 * gap + sign(gap) * abs(market)) // nullif(2 * market, 0) / 10 AS cost_saving_pct,
       (2000 * all_saved + sign(all_saved) * abs(all_would)) // nullif(2 * all_would, 0) / 10
           AS overall_saving_pct
FROM overall
ORDER BY cost_saving_pct DESC NULLS LAST, cat_id
