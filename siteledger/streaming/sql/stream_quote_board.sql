WITH dated AS (SELECT DISTINCT quote_id, strftime(quoted_at, '%Y-%m') AS month FROM raw_quotes)
SELECT cat_id, month, count(*) AS quote_count, avg(quoted_price_inr) AS avg_price,
       sum(selected)::BIGINT AS selected_count,
       first(quote_id ORDER BY quoted_price_inr, quote_id) FILTER (selected = 1) AS best_quote_id,
       min(quoted_price_inr) FILTER (selected = 1) AS best_price_inr
FROM {build_vendor_quotations} JOIN dated USING (quote_id)
SEMI JOIN material_categories USING (cat_id)
GROUP BY ALL
