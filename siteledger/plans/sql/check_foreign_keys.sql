WITH audits (child_table, child_column, parent_table, child_rows, null_rows, orphan_rows,
             orphan_keys) AS (
    SELECT 'raw_orders', 'project_id', 'projects', count(*), count(*) - count(c.project_id),
           count(c.project_id) - count(p.project_id),
           count(DISTINCT c.project_id) - count(DISTINCT p.project_id)
    FROM raw_orders c LEFT JOIN projects p ON p.project_id = c.project_id
    UNION ALL
    SELECT 'raw_orders', 'vendor_id', 'vendor_master', count(*), count(*) - count(c.vendor_id),
           count(c.vendor_id) - count(p.vendor_id),
           count(DISTINCT c.vendor_id) - count(DISTINCT p.vendor_id)
    FROM raw_orders c LEFT JOIN vendor_master p ON p.vendor_id = c.vendor_id
    UNION ALL
    SELECT 'raw_orders', 'cat_id', 'material_categories', count(*), count(*) - count(c.cat_id),
           count(c.cat_id) - count(p.cat_id),
           count(DISTINCT c.cat_id) - count(DISTINCT p.cat_id)
    FROM raw_orders c LEFT JOIN material_categories p ON p.cat_id = c.cat_id
    UNION ALL
    SELECT 'raw_quotes', 'vendor_id', 'vendor_master', count(*), count(*) - count(c.vendor_id),
           count(c.vendor_id) - count(p.vendor_id),
           count(DISTINCT c.vendor_id) - count(DISTINCT p.vendor_id)
    FROM raw_quotes c LEFT JOIN vendor_master p ON p.vendor_id = c.vendor_id
    UNION ALL
    SELECT 'raw_quotes', 'cat_id', 'material_categories', count(*), count(*) - count(c.cat_id),
           count(c.cat_id) - count(p.cat_id),
           count(DISTINCT c.cat_id) - count(DISTINCT p.cat_id)
    FROM raw_quotes c LEFT JOIN material_categories p ON p.cat_id = c.cat_id
    UNION ALL
    SELECT 'stock_counts', 'po_id', 'raw_orders', count(*), count(*) - count(c.po_id),
           count(c.po_id) - count(p.po_id),
           count(DISTINCT c.po_id) - count(DISTINCT p.po_id)
    FROM stock_counts c LEFT JOIN raw_orders p ON p.po_id = c.po_id
    UNION ALL
    SELECT 'vendor_master', 'cat_id', 'material_categories', count(*), count(*) - count(c.cat_id),
           count(c.cat_id) - count(p.cat_id),
           count(DISTINCT c.cat_id) - count(DISTINCT p.cat_id)
    FROM vendor_master c LEFT JOIN material_categories p ON p.cat_id = c.cat_id
    UNION ALL
    SELECT 'vendor_ratings', 'vendor_id', 'vendor_master', count(*), count(*) - count(c.vendor_id),
           count(c.vendor_id) - count(p.vendor_id),
           count(DISTINCT c.vendor_id) - count(DISTINCT p.vendor_id)
    FROM vendor_ratings c LEFT JOIN vendor_master p ON p.vendor_id = c.vendor_id
    UNION ALL
    SELECT 'price_benchmarks', 'cat_id', 'material_categories', count(*), count(*) - count(c.cat_id),
           count(c.cat_id) - count(p.cat_id),
           count(DISTINCT c.cat_id) - count(DISTINCT p.cat_id)
    FROM price_benchmarks c LEFT JOIN material_categories p ON p.cat_id = c.cat_id
)
FROM audits
