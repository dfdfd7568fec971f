SELECT status, count(*) AS count, sum(total_value_inr) AS value_inr
FROM {build_purchase_orders}
GROUP BY ALL
