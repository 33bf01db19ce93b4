SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(cst_key) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cst_key, ' ')) > 50) AS over_limit
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(cst_firstname) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cst_firstname, ' ')) > 50) AS over_limit
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(cst_lastname) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cst_lastname, ' ')) > 50) AS over_limit
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(cst_marital_status) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cst_marital_status, ' ')) > 50) AS over_limit
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(cst_gndr) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cst_gndr, ' ')) > 50) AS over_limit
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(prd_key) AS non_null,
       count(*) FILTER (WHERE length(rtrim(prd_key, ' ')) > 50) AS over_limit
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(prd_nm) AS non_null,
       count(*) FILTER (WHERE length(rtrim(prd_nm, ' ')) > 50) AS over_limit
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(prd_line) AS non_null,
       count(*) FILTER (WHERE length(rtrim(prd_line, ' ')) > 50) AS over_limit
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(sls_ord_num) AS non_null,
       count(*) FILTER (WHERE length(rtrim(sls_ord_num, ' ')) > 50) AS over_limit
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(sls_prd_key) AS non_null,
       count(*) FILTER (WHERE length(rtrim(sls_prd_key, ' ')) > 50) AS over_limit
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(cid) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cid, ' ')) > 50) AS over_limit
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(gen) AS non_null,
       count(*) FILTER (WHERE length(rtrim(gen, ' ')) > 10) AS over_limit
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(cid) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cid, ' ')) > 50) AS over_limit
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(cntry) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cntry, ' ')) > 20) AS over_limit
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(id) AS non_null,
       count(*) FILTER (WHERE length(rtrim(id, ' ')) > 50) AS over_limit
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(cat) AS non_null,
       count(*) FILTER (WHERE length(rtrim(cat, ' ')) > 50) AS over_limit
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(subcat) AS non_null,
       count(*) FILTER (WHERE length(rtrim(subcat, ' ')) > 50) AS over_limit
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(maintenance) AS non_null,
       count(*) FILTER (WHERE length(rtrim(maintenance, ' ')) > 50) AS over_limit
FROM erp_px_cat_g1v2
