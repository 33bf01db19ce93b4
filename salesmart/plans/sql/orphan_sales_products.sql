-- uses: silver_products
SELECT s.sls_prd_key, count(*) AS lines, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM crm_sales_details s
WHERE NOT EXISTS (
    SELECT 1 FROM silver_products p
    WHERE p.prd_end_dt IS NULL AND upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY s.sls_prd_key
