WITH latest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM feed_lines GROUP BY file_name
),
data_lines AS (
    SELECT DISTINCT l.feed, l.file_name, l.line_no, regexp_replace(l.line, '\r$', '') AS line
    FROM feed_lines l JOIN latest t ON l.file_name = t.file_name AND l.landed_at = t.landed_at
    WHERE l.line_no <> 1
),
crm_cust_info_lines AS (
    SELECT feed, file_name, line_no, line, TRY_CAST(nullif(f[1], '') AS BIGINT) AS cst_id, nullif(f[2], '') AS cst_key, nullif(f[3], '') AS cst_firstname, nullif(f[4], '') AS cst_lastname, nullif(f[5], '') AS cst_marital_status, nullif(f[6], '') AS cst_gndr, TRY_CAST(nullif(f[7], '') AS DATE) AS cst_create_date,
           CASE WHEN len(f) <> 7 THEN 'expected 7 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN nullif(f[1], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[1], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[1], '') AS BIGINT) IS NOT NULL) THEN 'cst_id is not a valid id'
                WHEN length(rtrim(nullif(f[2], ''), ' ')) > 50 THEN 'cst_key longer than 50 characters'
                WHEN length(rtrim(nullif(f[3], ''), ' ')) > 50 THEN 'cst_firstname longer than 50 characters'
                WHEN length(rtrim(nullif(f[4], ''), ' ')) > 50 THEN 'cst_lastname longer than 50 characters'
                WHEN length(rtrim(nullif(f[5], ''), ' ')) > 50 THEN 'cst_marital_status longer than 50 characters'
                WHEN length(rtrim(nullif(f[6], ''), ' ')) > 50 THEN 'cst_gndr longer than 50 characters'
                WHEN nullif(f[7], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[7], '') AS DATE) IS NOT NULL) THEN 'cst_create_date is not a valid date'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'cust_info') split
),
crm_cust_info_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM crm_cust_info_lines GROUP BY file_name
),
crm_prd_info_lines AS (
    SELECT feed, file_name, line_no, line, TRY_CAST(nullif(f[1], '') AS BIGINT) AS prd_id, nullif(f[2], '') AS prd_key, nullif(f[3], '') AS prd_nm, TRY_CAST(nullif(f[4], '') AS INTEGER) AS prd_cost, nullif(f[5], '') AS prd_line, CAST(TRY_CAST(nullif(f[6], '') AS DATE) AS TIMESTAMP) AS prd_start_dt, CAST(TRY_CAST(nullif(f[7], '') AS DATE) AS TIMESTAMP) AS prd_end_dt,
           CASE WHEN len(f) <> 7 THEN 'expected 7 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN nullif(f[1], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[1], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[1], '') AS BIGINT) IS NOT NULL) THEN 'prd_id is not a valid id'
                WHEN length(rtrim(nullif(f[2], ''), ' ')) > 50 THEN 'prd_key longer than 50 characters'
                WHEN length(rtrim(nullif(f[3], ''), ' ')) > 50 THEN 'prd_nm longer than 50 characters'
                WHEN nullif(f[4], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[4], ''), '-?[0-9]+') AND TRY_CAST(nullif(f[4], '') AS INTEGER) IS NOT NULL) THEN 'prd_cost is not a valid int'
                WHEN length(rtrim(nullif(f[5], ''), ' ')) > 5 THEN 'prd_line longer than 5 characters'
                WHEN nullif(f[6], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[6], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[6], '') AS DATE) IS NOT NULL) THEN 'prd_start_dt is not a valid timestamp'
                WHEN nullif(f[7], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[7], '') AS DATE) IS NOT NULL) THEN 'prd_end_dt is not a valid timestamp'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'prd_info') split
),
crm_prd_info_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM crm_prd_info_lines GROUP BY file_name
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
),
erp_cust_az12_lines AS (
    SELECT feed, file_name, line_no, line, nullif(f[1], '') AS cid, TRY_CAST(nullif(f[2], '') AS DATE) AS bdate, nullif(f[3], '') AS gen,
           CASE WHEN len(f) <> 3 THEN 'expected 3 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN length(rtrim(nullif(f[1], ''), ' ')) > 50 THEN 'cid longer than 50 characters'
                WHEN nullif(f[2], '') IS NOT NULL AND NOT (regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nullif(f[2], '') AS DATE) IS NOT NULL) THEN 'bdate is not a valid date'
                WHEN length(rtrim(nullif(f[3], ''), ' ')) > 10 THEN 'gen longer than 10 characters'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'cust_az12') split
),
erp_cust_az12_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM erp_cust_az12_lines GROUP BY file_name
),
erp_loc_a101_lines AS (
    SELECT feed, file_name, line_no, line, nullif(f[1], '') AS cid, nullif(f[2], '') AS cntry,
           CASE WHEN len(f) <> 2 THEN 'expected 2 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN length(rtrim(nullif(f[1], ''), ' ')) > 50 THEN 'cid longer than 50 characters'
                WHEN length(rtrim(nullif(f[2], ''), ' ')) > 20 THEN 'cntry longer than 20 characters'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'loc_a101') split
),
erp_loc_a101_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM erp_loc_a101_lines GROUP BY file_name
),
erp_px_cat_g1v2_lines AS (
    SELECT feed, file_name, line_no, line, nullif(f[1], '') AS id, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat, nullif(f[4], '') AS maintenance,
           CASE WHEN len(f) <> 4 THEN 'expected 4 fields, found ' || CAST(len(f) AS VARCHAR)
                WHEN length(rtrim(nullif(f[1], ''), ' ')) > 50 THEN 'id longer than 50 characters'
                WHEN length(rtrim(nullif(f[2], ''), ' ')) > 50 THEN 'cat longer than 50 characters'
                WHEN length(rtrim(nullif(f[3], ''), ' ')) > 50 THEN 'subcat longer than 50 characters'
                WHEN length(rtrim(nullif(f[4], ''), ' ')) > 50 THEN 'maintenance longer than 50 characters'
           END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines WHERE feed = 'px_cat_g1v2') split
),
erp_px_cat_g1v2_files AS (
    SELECT file_name, count(*) AS data_lines, count(reason) AS rejected, count(reason) > 10 AS failed
    FROM erp_px_cat_g1v2_lines GROUP BY file_name
)
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM crm_cust_info_lines l JOIN crm_cust_info_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
UNION ALL
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM crm_prd_info_lines l JOIN crm_prd_info_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
UNION ALL
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM crm_sales_details_lines l JOIN crm_sales_details_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
UNION ALL
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM erp_cust_az12_lines l JOIN erp_cust_az12_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
UNION ALL
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM erp_loc_a101_lines l JOIN erp_loc_a101_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
UNION ALL
SELECT l.feed, l.file_name, l.line_no, l.line, f.failed AS file_failed, l.reason
FROM erp_px_cat_g1v2_lines l JOIN erp_px_cat_g1v2_files f ON l.file_name = f.file_name WHERE l.reason IS NOT NULL
