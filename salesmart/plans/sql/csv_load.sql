WITH latest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM feed_lines GROUP BY file_name
),
data_lines AS (
    SELECT DISTINCT l.feed, l.file_name, l.line_no, regexp_replace(l.line, '\r$', '') AS line
    FROM feed_lines l JOIN latest t ON l.file_name = t.file_name AND l.landed_at = t.landed_at
    WHERE l.line_no <> 1
),
crm_sales_details_lines AS (
    SELECT feed, file_name, line_no, line, nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key, TRY_CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id, TRY_CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt, TRY_CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt, TRY_CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt, TRY_CAST(nullif(f[7], '') AS INTEGER) AS sls_sales, TRY_CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity, TRY_CAST(nullif(f[9], '') AS INTEGER) AS sls_price,
           CASE WHEN len(f) <> 9 THEN 'expected 9 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN length(rtrim(nullif(f[1], ''), ' ')) > 50 THEN 'sls_ord_num longer than 50 characters'
                WHEN length(rtrim(nullif(f[2], ''), ' ')) > 50 THEN 'sls_prd_key longer than 50 characters'
                WHEN nullif(f[3], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[3], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[3], '') AS BIGINT) IS NOT NULL) THEN 'sls_cust_id is not a valid id'
                WHEN nullif(f[4], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[4], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[4], '') AS INTEGER) IS NOT NULL) THEN 'sls_order_dt is not a valid int'
                WHEN nullif(f[5], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[5], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[5], '') AS INTEGER) IS NOT NULL) THEN 'sls_ship_dt is not a valid int'
                WHEN nullif(f[6], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[6], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[6], '') AS INTEGER) IS NOT NULL) THEN 'sls_due_dt is not a valid int'
                WHEN nullif(f[7], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[7], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[7], '') AS INTEGER) IS NOT NULL) THEN 'sls_sales is not a valid int'
                WHEN nullif(f[8], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[8], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[8], '') AS INTEGER) IS NOT NULL) THEN 'sls_quantity is not a valid int'
                WHEN nullif(f[9], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[9], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[9], '') AS INTEGER) IS NOT NULL) THEN 'sls_price is not a valid int'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'sales_details') split
),
crm_sales_details_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM crm_sales_details_lines GROUP BY file_name
)
SELECT l.file_name, l.line_no, l.sls_ord_num, l.sls_prd_key, l.sls_cust_id, l.sls_order_dt, l.sls_ship_dt, l.sls_due_dt, l.sls_sales, l.sls_quantity, l.sls_price
FROM crm_sales_details_lines l JOIN crm_sales_details_files f ON l.file_name = f.file_name
WHERE l.reason IS NULL AND NOT f.failed
