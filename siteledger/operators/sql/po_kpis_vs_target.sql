WITH rates AS (
    SELECT unnest(['on_time_pct', 'three_way_match_pct', 'amended_pct']) AS kpi,
           unnest([on_time_pct, three_way_match_pct, amended_pct]) AS value_pct,
           unnest([90, 90, 16])::DOUBLE AS target_pct
    FROM {po_summary}
)
SELECT *, coalesce(value_pct >= target_pct, false) AS at_or_above_target FROM rates
