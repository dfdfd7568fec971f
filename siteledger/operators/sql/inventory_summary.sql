SELECT total_records AS records, accurate_records AS accurate,
       inventory_accuracy_pct AS accuracy_pct, mismatch_count AS mismatches, replenish_alerts
FROM {inventory_accuracy}
