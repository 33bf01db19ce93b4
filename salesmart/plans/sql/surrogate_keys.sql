-- uses: silver_customers
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS row_key
FROM silver_customers
