WITH layout (place, kpi_name, target, if_met, if_missed) AS (VALUES
    (1, 'On-Time Material Availability %', '90%', 'Exceeded', 'Missed'),
    (2, 'Three-Way Match Success %', '90%', 'Met', 'Missed'),
    (3, 'Amended POs %', '<16%', 'Met', 'Exceeded'),
    (4, 'Inventory Accuracy %', '92%', 'Exceeded', 'Missed'),
    (5, 'Stock-Out Incidents', '<5', 'Met', 'Review'),
    (6, 'Vendor Dashboard Coverage %', '80%', 'Exceeded', 'Missed')
)
SELECT kpi_name AS kpi, layout.target,
       printf(if(unit = '%', '%.1f%%', '%.0f'), summary.achieved) AS achieved,
       if(summary.status IN ('Exceeded', 'Met'), if_met, if_missed) AS status
FROM layout JOIN {extract_kpi_summary} summary USING (kpi_name)
ORDER BY place
