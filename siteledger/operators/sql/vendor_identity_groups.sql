WITH RECURSIVE tidy AS (
    SELECT vendor_id,
           regexp_replace(trim(lower(gstin), ' '), ' +', ' ', 'g') AS gstin,
           nullif(regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g'), '') AS name,
           nullif(regexp_replace(trim(lower(city), ' '), ' +', ' ', 'g'), '') AS city
    FROM vendor_master
), links AS (
    SELECT a.vendor_id, b.vendor_id AS other
    FROM tidy a JOIN tidy b USING (gstin)
    WHERE regexp_full_match(gstin, '[a-z0-9]{15}')
    UNION
    SELECT a.vendor_id, b.vendor_id FROM tidy a JOIN tidy b USING (name, city)
), reachable (vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM tidy
    UNION
    SELECT r.vendor_id, l.other FROM reachable r JOIN links l ON l.vendor_id = r.other
), members AS (
    SELECT vendor_id, min(other) AS group_id FROM reachable GROUP BY vendor_id
), spending AS (
    SELECT vendor_id, sum(total_value_inr) AS spend FROM {build_purchase_orders} GROUP BY vendor_id
)
SELECT vendor_id, group_id, count(*) OVER firm AS group_size,
       coalesce(sum(spend) OVER firm, 0) AS group_spend_inr
FROM members LEFT JOIN spending USING (vendor_id)
WINDOW firm AS (PARTITION BY group_id)
