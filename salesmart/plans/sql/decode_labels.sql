SELECT 'marital' AS code_list, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS label,
       count(*) AS rows
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_gender', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END, count(*)
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'product_line', prd_line,
       CASE upper(trim(prd_line, ' '))
           WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
           ELSE 'n/a' END,
       count(*)
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_gender', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END,
       count(*)
FROM erp_cust_az12 GROUP BY gen
