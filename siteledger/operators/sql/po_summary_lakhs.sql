SELECT total_pos, on_time_deliveries AS on_time, on_time_pct, three_way_pass AS twm_pass,
       three_way_match_pct AS twm_pct, amended_pos AS amended, amended_pct, total_value_lakhs
FROM {po_summary}
