SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows,
       count(*) - count(cst_id) AS nulls, count(DISTINCT cst_id) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(cst_id) AS VARCHAR) AS min_value, CAST(max(cst_id) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows,
       count(*) - count(cst_key) AS nulls, count(DISTINCT cst_key) AS distinct_values,
       count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS blanks, count(*) FILTER (WHERE cst_key LIKE ' %' OR cst_key LIKE '% ') AS padded,
       CAST(min(cst_key) AS VARCHAR) AS min_value, CAST(max(cst_key) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows,
       count(*) - count(cst_firstname) AS nulls, count(DISTINCT cst_firstname) AS distinct_values,
       count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS blanks, count(*) FILTER (WHERE cst_firstname LIKE ' %' OR cst_firstname LIKE '% ') AS padded,
       CAST(min(cst_firstname) AS VARCHAR) AS min_value, CAST(max(cst_firstname) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows,
       count(*) - count(cst_lastname) AS nulls, count(DISTINCT cst_lastname) AS distinct_values,
       count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS blanks, count(*) FILTER (WHERE cst_lastname LIKE ' %' OR cst_lastname LIKE '% ') AS padded,
       CAST(min(cst_lastname) AS VARCHAR) AS min_value, CAST(max(cst_lastname) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows,
       count(*) - count(cst_marital_status) AS nulls, count(DISTINCT cst_marital_status) AS distinct_values,
       count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS blanks, count(*) FILTER (WHERE cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ') AS padded,
       CAST(min(cst_marital_status) AS VARCHAR) AS min_value, CAST(max(cst_marital_status) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows,
       count(*) - count(cst_gndr) AS nulls, count(DISTINCT cst_gndr) AS distinct_values,
       count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS blanks, count(*) FILTER (WHERE cst_gndr LIKE ' %' OR cst_gndr LIKE '% ') AS padded,
       CAST(min(cst_gndr) AS VARCHAR) AS min_value, CAST(max(cst_gndr) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows,
       count(*) - count(cst_create_date) AS nulls, count(DISTINCT cst_create_date) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(cst_create_date) AS VARCHAR) AS min_value, CAST(max(cst_create_date) AS VARCHAR) AS max_value
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows,
       count(*) - count(prd_id) AS nulls, count(DISTINCT prd_id) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(prd_id) AS VARCHAR) AS min_value, CAST(max(prd_id) AS VARCHAR) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows,
       count(*) - count(prd_key) AS nulls, count(DISTINCT prd_key) AS distinct_values,
       count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS blanks, count(*) FILTER (WHERE prd_key LIKE ' %' OR prd_key LIKE '% ') AS padded,
       CAST(min(prd_key) AS VARCHAR) AS min_value, CAST(max(prd_key) AS VARCHAR) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows,
       count(*) - count(prd_nm) AS nulls, count(DISTINCT prd_nm) AS distinct_values,
       count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS blanks, count(*) FILTER (WHERE prd_nm LIKE ' %' OR prd_nm LIKE '% ') AS padded,
       CAST(min(prd_nm) AS VARCHAR) AS min_value, CAST(max(prd_nm) AS VARCHAR) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows,
       count(*) - count(prd_cost) AS nulls, count(DISTINCT prd_cost) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(prd_cost) AS VARCHAR) AS min_value, CAST(max(prd_cost) AS VARCHAR) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows,
       count(*) - count(prd_line) AS nulls, count(DISTINCT prd_line) AS distinct_values,
       count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS blanks, count(*) FILTER (WHERE prd_line LIKE ' %' OR prd_line LIKE '% ') AS padded,
       CAST(min(prd_line) AS VARCHAR) AS min_value, CAST(max(prd_line) AS VARCHAR) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows,
       count(*) - count(prd_start_dt) AS nulls, count(DISTINCT prd_start_dt) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       strftime(min(prd_start_dt), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(prd_start_dt), '%Y-%m-%d %H:%M:%S') AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows,
       count(*) - count(prd_end_dt) AS nulls, count(DISTINCT prd_end_dt) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       strftime(min(prd_end_dt), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(prd_end_dt), '%Y-%m-%d %H:%M:%S') AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows,
       count(*) - count(sls_ord_num) AS nulls, count(DISTINCT sls_ord_num) AS distinct_values,
       count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS blanks, count(*) FILTER (WHERE sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ') AS padded,
       CAST(min(sls_ord_num) AS VARCHAR) AS min_value, CAST(max(sls_ord_num) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows,
       count(*) - count(sls_prd_key) AS nulls, count(DISTINCT sls_prd_key) AS distinct_values,
       count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS blanks, count(*) FILTER (WHERE sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ') AS padded,
       CAST(min(sls_prd_key) AS VARCHAR) AS min_value, CAST(max(sls_prd_key) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows,
       count(*) - count(sls_cust_id) AS nulls, count(DISTINCT sls_cust_id) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_cust_id) AS VARCHAR) AS min_value, CAST(max(sls_cust_id) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows,
       count(*) - count(sls_order_dt) AS nulls, count(DISTINCT sls_order_dt) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_order_dt) AS VARCHAR) AS min_value, CAST(max(sls_order_dt) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows,
       count(*) - count(sls_ship_dt) AS nulls, count(DISTINCT sls_ship_dt) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_ship_dt) AS VARCHAR) AS min_value, CAST(max(sls_ship_dt) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows,
       count(*) - count(sls_due_dt) AS nulls, count(DISTINCT sls_due_dt) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_due_dt) AS VARCHAR) AS min_value, CAST(max(sls_due_dt) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows,
       count(*) - count(sls_sales) AS nulls, count(DISTINCT sls_sales) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_sales) AS VARCHAR) AS min_value, CAST(max(sls_sales) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows,
       count(*) - count(sls_quantity) AS nulls, count(DISTINCT sls_quantity) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_quantity) AS VARCHAR) AS min_value, CAST(max(sls_quantity) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows,
       count(*) - count(sls_price) AS nulls, count(DISTINCT sls_price) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(sls_price) AS VARCHAR) AS min_value, CAST(max(sls_price) AS VARCHAR) AS max_value
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows,
       count(*) - count(cid) AS nulls, count(DISTINCT cid) AS distinct_values,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blanks, count(*) FILTER (WHERE cid LIKE ' %' OR cid LIKE '% ') AS padded,
       CAST(min(cid) AS VARCHAR) AS min_value, CAST(max(cid) AS VARCHAR) AS max_value
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows,
       count(*) - count(bdate) AS nulls, count(DISTINCT bdate) AS distinct_values,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded,
       CAST(min(bdate) AS VARCHAR) AS min_value, CAST(max(bdate) AS VARCHAR) AS max_value
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows,
       count(*) - count(gen) AS nulls, count(DISTINCT gen) AS distinct_values,
       count(*) FILTER (WHERE trim(gen, ' ') = '') AS blanks, count(*) FILTER (WHERE gen LIKE ' %' OR gen LIKE '% ') AS padded,
       CAST(min(gen) AS VARCHAR) AS min_value, CAST(max(gen) AS VARCHAR) AS max_value
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows,
       count(*) - count(cid) AS nulls, count(DISTINCT cid) AS distinct_values,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blanks, count(*) FILTER (WHERE cid LIKE ' %' OR cid LIKE '% ') AS padded,
       CAST(min(cid) AS VARCHAR) AS min_value, CAST(max(cid) AS VARCHAR) AS max_value
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows,
       count(*) - count(cntry) AS nulls, count(DISTINCT cntry) AS distinct_values,
       count(*) FILTER (WHERE trim(cntry, ' ') = '') AS blanks, count(*) FILTER (WHERE cntry LIKE ' %' OR cntry LIKE '% ') AS padded,
       CAST(min(cntry) AS VARCHAR) AS min_value, CAST(max(cntry) AS VARCHAR) AS max_value
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows,
       count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
       count(*) FILTER (WHERE trim(id, ' ') = '') AS blanks, count(*) FILTER (WHERE id LIKE ' %' OR id LIKE '% ') AS padded,
       CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows,
       count(*) - count(cat) AS nulls, count(DISTINCT cat) AS distinct_values,
       count(*) FILTER (WHERE trim(cat, ' ') = '') AS blanks, count(*) FILTER (WHERE cat LIKE ' %' OR cat LIKE '% ') AS padded,
       CAST(min(cat) AS VARCHAR) AS min_value, CAST(max(cat) AS VARCHAR) AS max_value
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows,
       count(*) - count(subcat) AS nulls, count(DISTINCT subcat) AS distinct_values,
       count(*) FILTER (WHERE trim(subcat, ' ') = '') AS blanks, count(*) FILTER (WHERE subcat LIKE ' %' OR subcat LIKE '% ') AS padded,
       CAST(min(subcat) AS VARCHAR) AS min_value, CAST(max(subcat) AS VARCHAR) AS max_value
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows,
       count(*) - count(maintenance) AS nulls, count(DISTINCT maintenance) AS distinct_values,
       count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS blanks, count(*) FILTER (WHERE maintenance LIKE ' %' OR maintenance LIKE '% ') AS padded,
       CAST(min(maintenance) AS VARCHAR) AS min_value, CAST(max(maintenance) AS VARCHAR) AS max_value
FROM erp_px_cat_g1v2
