WITH receipts AS (
    SELECT stock.*, unit_price_inr,
           (balance_qty IS NOT NULL AND unit_price_inr > 0) IS TRUE AS valued,
           balance_qty * unit_price_inr::DECIMAL(28, 2) AS worth
    FROM {days_of_cover} stock JOIN raw_orders USING (po_id)
)
SELECT project_id, cat_id,
       count(*) FILTER (valued) AS valued_receipts,
       count(*) FILTER (NOT valued) AS unvalued_receipts,
       sum(if(valued, worth, 0)) AS stock_value_inr,
       sum(if(valued AND days_of_cover > 14, worth, 0)) AS surplus_value_inr,
       coalesce(sum(unit_price_inr * abs(system_qty - received_qty)) FILTER (valued), 0)
           AS miscount_value_inr,
       (sum(worth * (DATE '2025-04-30' - grn_date)) FILTER (valued))::DOUBLE
           / nullif(stock_value_inr, 0)::DOUBLE AS avg_age_days
FROM receipts SEMI JOIN projects USING (project_id) SEMI JOIN material_categories USING (cat_id)
GROUP BY project_id, cat_id
