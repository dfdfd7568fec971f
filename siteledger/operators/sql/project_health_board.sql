WITH ordering AS (
    SELECT project_id, count(*) AS pos, count(*) FILTER (status = 'Open') AS waiting,
           sum(total_value_inr) AS spend, 100 * sum(on_time) / pos AS on_time_pct,
           100 * count(*) FILTER (three_way_match = 'Pass') / pos AS match_pct
    FROM {build_purchase_orders}
    GROUP BY project_id
), stocking AS (
    SELECT project_id, 100 * count(*) FILTER (accuracy_flag = 1) / count(*) AS accuracy_pct,
           count(*) FILTER (replenish_alert = 1) AS alerts
    FROM {days_of_cover}
    GROUP BY project_id
)
SELECT project_id, name AS project_name, coalesce(pos, 0) AS po_count,
       coalesce(waiting, 0) AS open_pos, coalesce(spend, 0) AS spend_inr,
       spend_inr::DOUBLE / if(capacity_kw > 0, capacity_kw, NULL) AS spend_per_kw,
       on_time_pct, match_pct, accuracy_pct, coalesce(alerts, 0) AS replenish_alerts,
       if(on_time_pct < 90, 1, 0) + if(match_pct < 90, 1, 0) + if(accuracy_pct < 92, 1, 0)
           + if(alerts >= 5, 1, 0) AS targets_missed
FROM projects LEFT JOIN ordering USING (project_id) LEFT JOIN stocking USING (project_id)
