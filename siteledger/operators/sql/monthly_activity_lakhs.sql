SELECT month, pos_raised, value_lakhs
FROM {monthly_activity}
ORDER BY month NULLS FIRST
