WITH stored (table_name, key, project_id, vendor_id, cat_id, po_id) AS (
    SELECT 'projects', project_id, NULL, NULL, NULL, NULL FROM projects
    UNION ALL SELECT 'material_categories', cat_id, NULL, NULL, NULL, NULL FROM material_categories
    UNION ALL SELECT 'vendors', vendor_id, NULL, NULL, cat_id, NULL FROM vendor_master
    UNION ALL SELECT 'purchase_orders', po_id, project_id, vendor_id, cat_id, NULL FROM raw_orders
    UNION ALL SELECT 'vendor_quotations', quote_id, NULL, vendor_id, cat_id, NULL
              FROM {build_vendor_quotations}
    UNION ALL SELECT 'inventory', inv_id, project_id, NULL, cat_id, po_id FROM {build_inventory}
    UNION ALL SELECT 'vendor_scorecards', vendor_id, NULL, vendor_id, cat_id, NULL
              FROM {build_vendor_scorecards}
), names (table_name) AS (VALUES
    ('projects'), ('material_categories'), ('vendors'), ('purchase_orders'), ('vendor_quotations'),
    ('inventory'), ('vendor_scorecards')
)
SELECT table_name, count(key) AS row_count, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (
           project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
           OR vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master)
           OR cat_id IS NOT NULL AND cat_id NOT IN (SELECT cat_id FROM material_categories)
           OR po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM raw_orders)
       ) AS orphan_rows
FROM names LEFT JOIN stored USING (table_name)
GROUP BY table_name
