WITH counted AS (
    SELECT project_id, count(*) AS total_pos, sum(on_time)::BIGINT AS on_time_pos
    FROM {build_purchase_orders}
    GROUP BY project_id
)
SELECT project_id, name AS project_name, state, total_pos, on_time_pos,
       (2000 * on_time_pos + total_pos) // (2 * total_pos) / 10 AS on_time_rate_pct
FROM counted JOIN projects USING (project_id)
ORDER BY on_time_rate_pct DESC, project_id
