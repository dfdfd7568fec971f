WITH priced AS (
    SELECT cat_id, quoted_price_inr AS price,
           unnest(['All', if(selected = 1, 'Selected', 'Not Selected')]) AS selection_status
    FROM {build_vendor_quotations} SEMI JOIN vendor_master USING (vendor_id)
    WHERE price IS NOT NULL
)
SELECT cat_id, selection_status, name AS material_category, count(*) AS quote_count,
       min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.25) AS q1_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS q3_price,
       max(price) AS max_price, avg(price) AS mean_price
FROM priced JOIN material_categories USING (cat_id)
GROUP BY ALL
