WITH split AS (
    SELECT line_id, file_name,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') AS well_formed,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_file_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'po_id,')
), checked AS (
    SELECT *,
           [regexp_full_match(x, '\d{4}-\d\d-\d\d') AND coalesce(year(try_cast(x AS DATE)) > 0, false)
            FOR x IN [f[5], f[7]] IF x IS NOT NULL]
           || [regexp_full_match(x, '-?\d+') AND try_cast(x AS INT) IS NOT NULL
               FOR x IN [f[6], f[8], f[11]] IF x IS NOT NULL]
           || [regexp_full_match(x, '-?\d+(\.\d\d?)?') AND try_cast(x AS DECIMAL(18, 2)) IS NOT NULL
               FOR x IN [f[9]] IF x IS NOT NULL] AS readable,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_contains(readable, false) THEN 'bad_value'
                WHEN f[1] IS NULL THEN 'no_key' END AS flaw
    FROM split
), decided AS (
    SELECT line_id, file_name, f,
           coalesce(flaw, if(po_id IS NOT NULL OR line_id > min(line_id) OVER (PARTITION BY flaw, f[1]),
                             'duplicate', 'loaded')) AS outcome
    FROM checked LEFT JOIN raw_orders ON po_id = f[1]
)
SELECT line_id, file_name, outcome, f[1] AS po_id, f[2] AS project_id, f[3] AS vendor_id,
       f[4] AS cat_id, f[5]::DATE AS order_date, f[6]::INT AS promised_lead_days,
       f[7]::DATE AS actual_date, f[8]::INT AS quantity, f[9]::DECIMAL(18, 2) AS unit_price_inr,
       f[10] AS three_way_match, f[11]::INT AS amended
FROM (SELECT * REPLACE (if(outcome = 'loaded', f, NULL) AS f) FROM decided)
