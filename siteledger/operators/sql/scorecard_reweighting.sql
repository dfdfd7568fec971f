WITH weighted AS (
    SELECT *, unnest(['base', 'price_first', 'delivery_first']) AS scenario,
           unnest([[0.30, 0.25, 0.20, 0.10, 0.10, 0.05],
                   [0.50, 0.15, 0.15, 0.10, 0.05, 0.05],
                   [0.20, 0.40, 0.15, 0.10, 0.10, 0.05]]::DOUBLE[][]) AS w
    FROM {build_vendor_scorecards} SEMI JOIN material_categories USING (cat_id)
    WHERE composite_score IS NOT NULL
), rescored AS (
    SELECT *,
           printf('%.2f', price_score * w[1] + delivery_score * w[2] + quality_score * w[3]
                          + responsiveness * w[4] + delivery_score * w[5]
                          + (5 + 5 * gstin_verified) * w[6])::DOUBLE AS score,
           CASE WHEN score >= 8 THEN 'Preferred' WHEN score >= 6.5 THEN 'Approved'
                ELSE 'Under Review' END AS tier
    FROM weighted
)
SELECT scenario, vendor_id, cat_id, score AS composite_score, tier AS status,
       rank() OVER (PARTITION BY scenario, cat_id ORDER BY score DESC) AS category_rank,
       tier != rescored.status AS tier_changed
FROM rescored
