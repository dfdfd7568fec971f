WITH flows AS (
    SELECT project_id, cat_id,
           sum(received_qty)::BIGINT AS total_received, sum(issued_qty)::BIGINT AS total_issued,
           sum(balance_qty)::BIGINT AS balance_qty,
           sum(days_of_cover) AS days, count(days_of_cover) AS n,
           count(*) FILTER (replenish_alert = 1) AS replenish_alerts
    FROM {days_of_cover}
    GROUP BY ALL
)
SELECT project_id, cat_id, p.name AS project, c.name AS category,
       total_received, total_issued, balance_qty,
       (20 * days + n) // (2 * n) / 10 AS avg_days_of_cover, replenish_alerts
FROM flows JOIN projects p USING (project_id) JOIN material_categories c USING (cat_id)
ORDER BY project NULLS FIRST, avg_days_of_cover NULLS FIRST, project_id, cat_id
