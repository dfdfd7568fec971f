WITH records AS (
    SELECT vendor_id, count(*) AS pos, printf('%.3f', sum(on_time) / count(*))::DOUBLE AS rate
    FROM {build_purchase_orders}
    GROUP BY vendor_id
)
SELECT vendor_id,
       coalesce(pos, 0) AS total_pos,
       if(pos > 0, rate, prior_on_time_rate) AS on_time_rate,
       if(pos > 0, printf('%.1f', rate * 10)::DOUBLE, prior_delivery_score) AS delivery_score
FROM vendor_master LEFT JOIN vendor_ratings USING (vendor_id) LEFT JOIN records USING (vendor_id)
