WITH variants (table_name, key_column, key, copies) AS (
    SELECT 'raw_orders', 'po_id', po_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
    UNION ALL
    SELECT 'raw_quotes', 'quote_id', quote_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM raw_quotes GROUP BY ALL)
    UNION ALL
    SELECT 'stock_counts', 'count_id', count_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM stock_counts GROUP BY ALL)
    UNION ALL
    SELECT 'projects', 'project_id', project_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM projects GROUP BY ALL)
    UNION ALL
    SELECT 'vendor_master', 'vendor_id', vendor_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM vendor_master GROUP BY ALL)
    UNION ALL
    SELECT 'vendor_ratings', 'vendor_id', vendor_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM vendor_ratings GROUP BY ALL)
    UNION ALL
    SELECT 'material_categories', 'cat_id', cat_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM material_categories GROUP BY ALL)
    UNION ALL
    SELECT 'price_benchmarks', 'cat_id', cat_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM price_benchmarks GROUP BY ALL)
    UNION ALL
    SELECT 'order_changes', 'change_id', change_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM order_changes GROUP BY ALL)
    UNION ALL
    SELECT 'stock_counts', 'po_id', po_id::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM stock_counts GROUP BY ALL)
    UNION ALL
    SELECT 'vendor_master', 'gstin', gstin::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM vendor_master GROUP BY ALL)
), per_key AS (
    SELECT table_name, key_column, key, sum(copies) AS n, count(*) AS kinds FROM variants GROUP BY ALL
), audits (table_name, key_column) AS (VALUES
    ('raw_orders', 'po_id'),
    ('raw_quotes', 'quote_id'),
    ('stock_counts', 'count_id'),
    ('projects', 'project_id'),
    ('vendor_master', 'vendor_id'),
    ('vendor_ratings', 'vendor_id'),
    ('material_categories', 'cat_id'),
    ('price_benchmarks', 'cat_id'),
    ('order_changes', 'change_id'),
    ('stock_counts', 'po_id'),
    ('vendor_master', 'gstin')
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       row_count - null_keys - count(key) AS surplus_rows,
       count(key) FILTER (kinds > 1) AS conflicting_keys
FROM audits LEFT JOIN per_key USING (table_name, key_column)
GROUP BY table_name, key_column
