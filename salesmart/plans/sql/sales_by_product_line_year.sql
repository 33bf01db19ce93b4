-- uses: fact_sales
SELECT p.product_line,
       CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS lines,
       count(DISTINCT f.product_key) AS products
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
