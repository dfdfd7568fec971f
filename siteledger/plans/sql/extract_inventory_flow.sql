SELECT inv_id, p.name AS project_name, state AS project_state, c.name AS material_category,
       i.* EXCLUDE (inv_id, po_id, cat_id, project_id),
       if(accuracy_flag = 1, 'Accurate', 'Mismatch') AS accuracy_status,
       if(replenish_alert = 1, 'Replenish Now', 'OK') AS replenish_status,
       CASE WHEN days_of_cover <= 3 THEN 'Critical' WHEN days_of_cover <= 7 THEN 'Low'
            WHEN days_of_cover <= 14 THEN 'Adequate' ELSE 'Surplus' END AS stock_health,
       (2000 * issued_qty::BIGINT + sign(issued_qty) * abs(received_qty::BIGINT))
           // nullif(2 * received_qty::BIGINT, 0) / 10 AS utilisation_pct
FROM {build_inventory} i JOIN projects p USING (project_id) JOIN material_categories c USING (cat_id)
ORDER BY days_of_cover NULLS FIRST, grn_date, inv_id
