-- uses: fact_sales
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year,
       c.country,
       p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(DISTINCT f.order_number) AS orders,
       count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2, 3
