SELECT sls_cust_id, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders
FROM crm_sales_details
WHERE sls_cust_id IS NULL
   OR sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
GROUP BY sls_cust_id
