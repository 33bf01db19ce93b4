-- uses: fact_sales
SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'customer_ids_unique' AS check_name,
           CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM silver_customers GROUP BY cst_id) g
                          WHERE n > 1), 0) AS BIGINT) AS violations
    UNION ALL
    SELECT 'customer_keys_dense',
           (SELECT count(*) FROM dim_customers)
           - (SELECT count(DISTINCT customer_key) FROM dim_customers
              WHERE customer_key BETWEEN 1 AND (SELECT count(*) FROM dim_customers))
    UNION ALL
    SELECT 'product_keys_dense',
           (SELECT count(*) FROM dim_products)
           - (SELECT count(DISTINCT product_key) FROM dim_products
              WHERE product_key BETWEEN 1 AND (SELECT count(*) FROM dim_products))
    UNION ALL
    SELECT 'one_open_version',
           (SELECT count(*) FROM (
               SELECT upper(rtrim(prd_key, ' ')) AS k, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
               FROM silver_products WHERE prd_start_dt IS NOT NULL GROUP BY 1) g
            WHERE open_versions <> 1)
    UNION ALL
    SELECT 'fact_rows', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales))
    UNION ALL
    SELECT 'unmatched_products', (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)
    UNION ALL
    SELECT 'unmatched_customers', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
) checks
