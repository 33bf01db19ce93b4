-- uses: silver_customers, silver_products
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cst_id
                   ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                            cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) r
    WHERE rn = 1
),
cust AS (
    SELECT count(*) FILTER (WHERE k.cst_firstname IS DISTINCT FROM s.cst_firstname) AS cst_firstname,
           count(*) FILTER (WHERE k.cst_lastname IS DISTINCT FROM s.cst_lastname) AS cst_lastname,
           count(*) FILTER (WHERE k.cst_marital_status IS DISTINCT FROM s.cst_marital_status) AS cst_marital_status,
           count(*) FILTER (WHERE k.cst_gndr IS DISTINCT FROM s.cst_gndr) AS cst_gndr,
           (SELECT count(*) FROM crm_cust_info) - count(*) AS removed_rows,
           (SELECT count(*) FROM crm_cust_info) AS rows
    FROM kept k JOIN silver_customers s ON k.cst_id = s.cst_id
),
prd AS (
    SELECT count(*) FILTER (WHERE r.prd_cost IS DISTINCT FROM s.prd_cost) AS prd_cost,
           count(*) FILTER (WHERE r.prd_line IS DISTINCT FROM s.prd_line) AS prd_line,
           count(*) FILTER (WHERE r.prd_start_dt IS DISTINCT FROM CAST(s.prd_start_dt AS TIMESTAMP)) AS prd_start_dt,
           count(*) FILTER (WHERE CAST(r.prd_end_dt AS DATE) IS DISTINCT FROM s.prd_end_dt) AS prd_end_dt,
           count(*) AS rows
    FROM crm_prd_info r JOIN silver_products s ON r.prd_id = s.prd_id
),
sales AS (
    SELECT count(*) FILTER (WHERE sls_order_dt IS NOT NULL
                            AND NOT (sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8)) AS sls_order_dt,
           count(*) FILTER (WHERE sls_ship_dt IS NOT NULL
                            AND NOT (sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8)) AS sls_ship_dt,
           count(*) FILTER (WHERE sls_due_dt IS NOT NULL
                            AND NOT (sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8)) AS sls_due_dt,
           count(*) FILTER (WHERE sls_sales IS DISTINCT FROM
                            (CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                                  THEN sls_quantity * abs(sls_price) ELSE sls_sales END)) AS sls_sales,
           count(*) FILTER (WHERE sls_price IS DISTINCT FROM
                            (CASE WHEN sls_price < 0 THEN -sls_price
                                  WHEN sls_price = 0 OR sls_price IS NULL
                                  THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
                                  ELSE sls_price END)) AS sls_price,
           count(*) AS rows
    FROM crm_sales_details
),
demo AS (
    SELECT count(*) FILTER (WHERE length(rtrim(cid, ' ')) = 13) AS cid,
           count(*) FILTER (WHERE CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00') AS bdate,
           count(*) FILTER (WHERE gen IS DISTINCT FROM
                            (CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                                  WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END)) AS gen,
           count(*) AS rows
    FROM erp_cust_az12
),
loc AS (
    SELECT count(*) FILTER (WHERE cid LIKE '%-%') AS cid,
           count(*) FILTER (WHERE cntry IS DISTINCT FROM
                            (CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
                                  WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
                                  WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                                  ELSE trim(cntry, ' ') END)) AS cntry,
           count(*) AS rows
    FROM erp_loc_a101
)
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS changed, rows FROM cust
UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname, rows FROM cust
UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, rows FROM cust
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, rows FROM cust
UNION ALL SELECT 'crm_cust_info', 'removed_rows', removed_rows, rows FROM cust
UNION ALL SELECT 'crm_prd_info', 'prd_cost', prd_cost, rows FROM prd
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, rows FROM prd
UNION ALL SELECT 'crm_prd_info', 'prd_start_dt', prd_start_dt, rows FROM prd
UNION ALL SELECT 'crm_prd_info', 'prd_end_dt', prd_end_dt, rows FROM prd
UNION ALL SELECT 'crm_sales_details', 'sls_order_dt', sls_order_dt, rows FROM sales
UNION ALL SELECT 'crm_sales_details', 'sls_ship_dt', sls_ship_dt, rows FROM sales
UNION ALL SELECT 'crm_sales_details', 'sls_due_dt', sls_due_dt, rows FROM sales
UNION ALL SELECT 'crm_sales_details', 'sls_sales', sls_sales, rows FROM sales
UNION ALL SELECT 'crm_sales_details', 'sls_price', sls_price, rows FROM sales
UNION ALL SELECT 'erp_cust_az12', 'cid', cid, rows FROM demo
UNION ALL SELECT 'erp_cust_az12', 'bdate', bdate, rows FROM demo
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, rows FROM demo
UNION ALL SELECT 'erp_loc_a101', 'cid', cid, rows FROM loc
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, rows FROM loc
