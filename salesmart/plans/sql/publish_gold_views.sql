-- uses: fact_sales
SELECT 'dim_customers' AS view_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
