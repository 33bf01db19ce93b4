-- uses: silver_products
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt
FROM silver_products
WHERE prd_end_dt IS NULL
