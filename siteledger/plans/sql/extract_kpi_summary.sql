WITH orders AS {po_summary},
stock AS {inventory_accuracy},
vendors AS (
    SELECT printf('%.1f', count(*) FILTER (status = 'Preferred') / nullif(count(*), 0) * 100)::DOUBLE
               AS preferred,
           printf('%.1f', count(composite_score) / nullif(count(*), 0) * 100)::DOUBLE AS scored
    FROM {build_vendor_scorecards}
), saving AS (
    SELECT any_value(overall_saving_pct) AS pct FROM {benchmark_saving}
), kpis (place, kpi_name, target, paper, unit, achieved) AS (VALUES
    (1, 'On-Time Material Availability %', 90, 95, '%', (SELECT on_time_pct FROM orders)),
    (2, 'Procurement Cost Optimisation %', 20, 36, '%', (SELECT pct FROM saving)),
    (3, 'POs Processed', 40, 50, 'count', (SELECT total_pos FROM orders)),
    (4, 'Inventory Accuracy %', 92, 96.8, '%', (SELECT inventory_accuracy_pct FROM stock)),
    (5, 'Three-Way Match Success %', 90, 94, '%', (SELECT three_way_match_pct FROM orders)),
    (6, 'Stock-Out Incidents', 5, 3, 'count', (SELECT replenish_alerts FROM stock)),
    (7, 'Total Procurement Spend (Lakhs)', 0, 0, 'INR L', (SELECT total_value_lakhs FROM orders)),
    (8, 'Amended POs %', 16, 16, '%', (SELECT amended_pct FROM orders)),
    (9, 'Preferred Vendors %', 70, 100, '%', (SELECT preferred FROM vendors)),
    (10, 'Vendor Dashboard Coverage %', 80, 100, '%', (SELECT scored FROM vendors))
)
SELECT kpi_name, target::DOUBLE AS target, achieved, unit,
       CASE place WHEN 6 THEN if(achieved < target, 'Met', 'Review')
                  WHEN 7 THEN 'Informational'
                  WHEN 8 THEN if(achieved <= target, 'Met', 'Review')
                  ELSE if(achieved >= target, 'Exceeded', 'Missed') END AS status,
       paper::DOUBLE AS paper_reported
FROM kpis
ORDER BY place
