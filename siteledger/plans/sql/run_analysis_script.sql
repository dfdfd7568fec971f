WITH results (statement, query_name, row_count) AS (VALUES
    ('1A', 'on_time_overall', (SELECT count(*) FROM {on_time_overall})),
    ('1B', 'on_time_by_category', (SELECT count(*) FROM {on_time_by_category})),
    ('1C', 'on_time_by_project', (SELECT count(*) FROM {on_time_by_project})),
    ('1D', 'lead_time_by_category', (SELECT count(*) FROM {lead_time_by_category})),
    ('1E', 'monthly_activity', (SELECT count(*) FROM {monthly_activity})),
    ('2A', 'price_spread', (SELECT count(*) FROM {price_spread})),
    ('2B', 'vendor_quote_stats', (SELECT count(*) FROM {vendor_quote_stats})),
    ('2C', 'benchmark_saving', (SELECT count(*) FROM {benchmark_saving})),
    ('3A', 'po_summary', (SELECT count(*) FROM {po_summary})),
    ('3B', 'po_status_breakdown', (SELECT count(*) FROM {po_status_breakdown})),
    ('3C', 'top_pos', (SELECT count(*) FROM {top_pos})),
    ('3D', 'amendments_by_category', (SELECT count(*) FROM {amendments_by_category})),
    ('4A', 'inventory_accuracy', (SELECT count(*) FROM {inventory_accuracy})),
    ('4B', 'inventory_accuracy_by_category', (SELECT count(*) FROM {inventory_accuracy_by_category})),
    ('4C', 'inventory_flow_summary', (SELECT count(*) FROM {inventory_flow_summary})),
    ('4D', 'replenishment_alerts', (SELECT count(*) FROM {replenishment_alerts})),
    ('5A', 'vendor_scorecard', (SELECT count(*) FROM {vendor_scorecard})),
    ('5B', 'vendors_under_review', (SELECT count(*) FROM {vendors_under_review})),
    ('5C', 'best_vendor_per_category', (SELECT count(*) FROM {best_vendor_per_category})),
    ('5D', 'vendor_score_vs_spend', (SELECT count(*) FROM {vendor_score_vs_spend})),
    ('6A', 'executive_kpis', (SELECT count(*) FROM {executive_kpis}))
)
SELECT statement, statement[1]::INT AS section, query_name, row_count FROM results
