WITH positions AS (
    SELECT state, cat_id, project_id,
           sum(balance_qty - if(days_of_cover > 14, 14, 7)
                             * greatest(1, round_even(issued_qty / 30, 0)))::BIGINT AS net
    FROM {days_of_cover} JOIN projects USING (project_id) JOIN material_categories USING (cat_id)
    WHERE days_of_cover NOT BETWEEN 7 AND 14
    GROUP BY ALL
), queued AS (
    SELECT *,
           sum(abs(net)) OVER (PARTITION BY state, cat_id, sign(net)
                               ORDER BY abs(net) DESC, project_id) AS ends_at,
           ends_at - abs(net) AS starts_at
    FROM positions
)
SELECT state, cat_id, giver.project_id AS from_project_id, taker.project_id AS to_project_id,
       (least(giver.ends_at, taker.ends_at) - greatest(giver.starts_at, taker.starts_at))::BIGINT
           AS transfer_qty
FROM queued giver JOIN queued taker USING (state, cat_id)
WHERE giver.net > 0 AND taker.net < 0 AND transfer_qty > 0
