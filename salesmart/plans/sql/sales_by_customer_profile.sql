-- uses: fact_sales
SELECT c.country, c.gender, c.marital_status,
       count(DISTINCT f.customer_key) AS customers,
       count(*) AS lines,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
