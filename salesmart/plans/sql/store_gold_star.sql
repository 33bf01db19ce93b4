-- uses: fact_sales, dim_customers, dim_products
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(*) FILTER (product_key IS NOT NULL AND customer_key IS NOT NULL) AS linked_rows
FROM fact_sales
UNION ALL
SELECT 'dim_customers', count(*), count(*) FILTER (customer_key IN (SELECT customer_key FROM fact_sales WHERE customer_key IS NOT NULL))
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(*) FILTER (product_key IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL))
FROM dim_products
