SELECT project_id, project AS project_name, sum(total_received)::BIGINT AS total_received,
       sum(total_issued)::BIGINT AS total_issued, sum(balance_qty)::BIGINT AS total_balance
FROM {inventory_flow_summary}
GROUP BY ALL
